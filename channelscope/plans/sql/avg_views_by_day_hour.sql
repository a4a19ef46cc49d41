WITH clean AS (
  SELECT DISTINCT run_id, video_id, channelTitle, title,
    coalesce(description, 'N/A') AS description, coalesce(tags, 'N/A') AS tags,
    CASE WHEN regexp_full_match(publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}') THEN timezone('UTC', try_strptime(publishedAt, '%Y-%m-%d %H:%M:%S%z')) END AS publishedAt,
    CASE WHEN regexp_full_match(viewCount, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(viewCount, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS viewCount,
    coalesce(CASE WHEN regexp_full_match(likeCount, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(likeCount, '^([+-]?[0-9]+)', 1) AS BIGINT) END, 0) AS likeCount,
    coalesce(CASE WHEN regexp_full_match(commentCount, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(commentCount, '^([+-]?[0-9]+)', 1) AS BIGINT) END, 0) AS commentCount,
    definition, CASE lower(caption) WHEN 'true' THEN true WHEN 'false' THEN false END AS caption, publishDayName,
    coalesce(CASE WHEN regexp_full_match(durationSecs, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(durationSecs AS DOUBLE)) THEN TRY_CAST(durationSecs AS DOUBLE) END, CASE WHEN regexp_matches(duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$') AND regexp_matches(duration, '[WDHMS]$') THEN coalesce(TRY_CAST(regexp_extract(duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$', 1) AS DOUBLE), 0) * 604800 + coalesce(TRY_CAST(regexp_extract(duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$', 2) AS DOUBLE), 0) * 86400 + coalesce(TRY_CAST(regexp_extract(duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$', 3) AS DOUBLE), 0) * 3600 + coalesce(TRY_CAST(regexp_extract(duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$', 4) AS DOUBLE), 0) * 60 + coalesce(TRY_CAST(regexp_extract(duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$', 5) AS DOUBLE), 0) * 1 END) AS durationSecs,
    CASE WHEN regexp_full_match(tagsCount, '[+-]?[0-9]+') THEN TRY_CAST(tagsCount AS INTEGER) END AS tagsCount,
    coalesce(CASE WHEN regexp_full_match(likeRatio, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(likeRatio AS DOUBLE)) THEN TRY_CAST(likeRatio AS DOUBLE) END, 0) AS likeRatio,
    coalesce(CASE WHEN regexp_full_match(commentRatio, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(commentRatio AS DOUBLE)) THEN TRY_CAST(commentRatio AS DOUBLE) END, 0) AS commentRatio,
    CASE WHEN regexp_full_match(titleLength, '[+-]?[0-9]+') THEN TRY_CAST(titleLength AS INTEGER) END AS titleLength
  FROM video_snapshots WHERE run_id = (SELECT run_id FROM video_snapshots ORDER BY captured_at DESC, run_id DESC LIMIT 1))
SELECT publishDayName, CAST(hour(publishedAt) AS INTEGER) AS publish_hour, count(*) AS n_videos, CAST(sum(viewCount) AS DOUBLE) / count(viewCount) AS avg_views
FROM clean GROUP BY ALL
