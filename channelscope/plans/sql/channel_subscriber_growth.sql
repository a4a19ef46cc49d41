WITH items AS (
  SELECT DISTINCT run_id, item FROM (
    SELECT run_id, unnest(items) AS item FROM channel_responses WHERE items IS NOT NULL)
  WHERE item IS NOT NULL),
stats AS (
  SELECT run_id, item.id AS channel_id,
    CASE WHEN regexp_full_match(item.statistics.subscriberCount, '[0-9]+') THEN TRY_CAST(item.statistics.subscriberCount AS BIGINT) END AS subscribers,
    CASE WHEN regexp_full_match(item.statistics.viewCount, '[0-9]+') THEN TRY_CAST(item.statistics.viewCount AS BIGINT) END AS views,
    CASE WHEN regexp_full_match(item.statistics.videoCount, '[0-9]+') THEN TRY_CAST(item.statistics.videoCount AS BIGINT) END AS totalVideos
  FROM items WHERE item.id IN (SELECT channel_id FROM tracked_channels)),
per_run AS (
  SELECT run_id, channel_id, max(subscribers) AS subscribers, max(views) AS views, max(totalVideos) AS totalVideos
  FROM stats GROUP BY run_id, channel_id),
run_order AS (SELECT run_id, min(fetched_at) AS run_fetched_at FROM channel_responses GROUP BY run_id),
lagged AS (
  SELECT p.*, lag(p.run_id) OVER w AS previous_run_id, lag(subscribers) OVER w AS ps, lag(views) OVER w AS pv,
         lag(totalVideos) OVER w AS pt
  FROM per_run p JOIN run_order o ON o.run_id = p.run_id
  WINDOW w AS (PARTITION BY channel_id ORDER BY run_fetched_at, p.run_id))
SELECT run_id, channel_id, subscribers, views, totalVideos, previous_run_id,
  subscribers - ps AS subscribers_gained, views - pv AS views_gained, totalVideos - pt AS videos_added
FROM lagged
