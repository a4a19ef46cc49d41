WITH per_run AS (
  SELECT run_id, video_id, max(timezone('UTC', captured_at)) AS captured_at, max(CASE WHEN regexp_full_match(viewCount, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(viewCount, '^([+-]?[0-9]+)', 1) AS BIGINT) END) AS viewCount
  FROM video_snapshots GROUP BY run_id, video_id),
lagged AS (
  SELECT *, lag(run_id) OVER w AS previous_run_id, lag(viewCount) OVER w AS previous_viewCount,
         lag(captured_at) OVER w AS previous_at
  FROM per_run WINDOW w AS (PARTITION BY video_id ORDER BY captured_at, run_id))
SELECT run_id, video_id, viewCount, previous_run_id, previous_viewCount,
  viewCount - previous_viewCount AS views_gained,
  (epoch_us(captured_at) - epoch_us(previous_at)) / 3600000000.0 AS hours_since_previous
FROM lagged
