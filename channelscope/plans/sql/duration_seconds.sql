WITH vitems AS (
  SELECT DISTINCT run_id, item FROM (
    SELECT run_id, unnest(items) AS item FROM video_responses WHERE items IS NOT NULL)
  WHERE item IS NOT NULL)
SELECT run_id, item.id AS video_id,
  CASE WHEN regexp_matches(item.contentDetails.duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$') AND regexp_matches(item.contentDetails.duration, '[WDHMS]$') THEN coalesce(TRY_CAST(regexp_extract(item.contentDetails.duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$', 1) AS DOUBLE), 0) * 604800 + coalesce(TRY_CAST(regexp_extract(item.contentDetails.duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$', 2) AS DOUBLE), 0) * 86400 + coalesce(TRY_CAST(regexp_extract(item.contentDetails.duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$', 3) AS DOUBLE), 0) * 3600 + coalesce(TRY_CAST(regexp_extract(item.contentDetails.duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$', 4) AS DOUBLE), 0) * 60 + coalesce(TRY_CAST(regexp_extract(item.contentDetails.duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$', 5) AS DOUBLE), 0) * 1 END AS durationSecs
FROM vitems
