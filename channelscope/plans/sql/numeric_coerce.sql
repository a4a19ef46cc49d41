WITH vitems AS (
  SELECT DISTINCT run_id, item FROM (
    SELECT run_id, unnest(items) AS item FROM video_responses WHERE items IS NOT NULL)
  WHERE item IS NOT NULL)
SELECT run_id, item.id AS video_id,
  CASE WHEN regexp_full_match(item.statistics.viewCount, '[0-9]+') THEN TRY_CAST(item.statistics.viewCount AS BIGINT) END AS viewCount,
  CASE WHEN regexp_full_match(item.statistics.likeCount, '[0-9]+') THEN TRY_CAST(item.statistics.likeCount AS BIGINT) END AS likeCount,
  CASE WHEN regexp_full_match(item.statistics.favouriteCount, '[0-9]+') THEN TRY_CAST(item.statistics.favouriteCount AS BIGINT) END AS favouriteCount,
  CASE WHEN regexp_full_match(item.statistics.commentCount, '[0-9]+') THEN TRY_CAST(item.statistics.commentCount AS BIGINT) END AS commentCount
FROM vitems
