WITH vitems AS (
  SELECT DISTINCT run_id, item FROM (
    SELECT run_id, unnest(items) AS item FROM video_responses WHERE items IS NOT NULL)
  WHERE item IS NOT NULL)
SELECT run_id, item.id AS video_id,
  CAST(CASE WHEN regexp_full_match(item.statistics.commentCount, '[0-9]+') THEN TRY_CAST(item.statistics.commentCount AS BIGINT) END AS DOUBLE) / CAST(NULLIF(CASE WHEN regexp_full_match(item.statistics.viewCount, '[0-9]+') THEN TRY_CAST(item.statistics.viewCount AS BIGINT) END, 0) AS DOUBLE) * 1000 AS commentRatio
FROM vitems
