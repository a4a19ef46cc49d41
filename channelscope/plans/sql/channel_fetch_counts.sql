WITH chan_items AS (
  SELECT run_id, page_no, fetched_at, pos, item FROM (
    SELECT run_id, page_no, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS pos
    FROM channel_responses WHERE items IS NOT NULL)
  WHERE item IS NOT NULL),
allowed AS (
  SELECT run_id, page_no, fetched_at, pos, item.id AS channel_id, item.snippet.title AS channelName,
         item.contentDetails.relatedPlaylists.uploads AS playlistId
  FROM chan_items WHERE item.id IN (SELECT channel_id FROM tracked_channels)),
chosen AS (
  SELECT run_id, channelName, playlistId FROM allowed WHERE channelName IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, channelName
                             ORDER BY page_no, pos, fetched_at, playlistId NULLS FIRST) = 1),
playlist_responses_latest AS (
  SELECT * FROM playlist_responses
  QUALIFY row_number() OVER (PARTITION BY run_id, request_key, page_no ORDER BY fetched_at DESC) = 1),
entries AS (
  SELECT run_id, playlistId, page_no, CAST(pos AS INTEGER) AS pos, entry.contentDetails.videoId AS video_id FROM (
    SELECT run_id, request_key AS playlistId, page_no, unnest(items) AS entry, generate_subscripts(items, 1) - 1 AS pos
    FROM playlist_responses_latest WHERE items IS NOT NULL)),
capped AS (SELECT * FROM entries WHERE (page_no = 0 AND pos < 5) OR (page_no BETWEEN 1 AND 4)),
chosen_entries AS (
  SELECT e.run_id, e.playlistId, e.page_no, e.pos, e.video_id, c.channelName
  FROM capped e JOIN chosen c ON e.run_id = c.run_id AND e.playlistId = c.playlistId
  WHERE e.video_id IS NOT NULL),
vitems AS (
  SELECT DISTINCT run_id, item FROM (
    SELECT run_id, unnest(items) AS item FROM video_responses WHERE items IS NOT NULL)
  WHERE item IS NOT NULL),
joined AS (
  SELECT e.*, v.item FROM chosen_entries e JOIN vitems v ON v.run_id = e.run_id AND v.item.id = e.video_id),
slots AS (
  SELECT run_id, playlistId, CAST(row_number() OVER (PARTITION BY run_id, playlistId ORDER BY page_no, pos) AS INTEGER) AS slot, video_id
  FROM chosen_entries QUALIFY slot <= 4),
comment_responses_latest AS (
  SELECT * FROM comment_responses
  QUALIFY row_number() OVER (PARTITION BY run_id, request_key, page_no ORDER BY fetched_at DESC) = 1),
threads AS (
  SELECT run_id, request_key AS video_id,
         flatten(list(list_transform(items, lambda x: x.snippet.topLevelComment.snippet.textOriginal) ORDER BY page_no)) AS comments
  FROM comment_responses_latest WHERE items IS NOT NULL GROUP BY run_id, request_key),
video_rows AS (SELECT run_id, channelName, count(*) AS n FROM joined GROUP BY run_id, channelName),
slot_videos AS (SELECT DISTINCT run_id, playlistId, video_id FROM slots),
comment_rows AS (
  SELECT s.run_id, s.playlistId, count(*) AS n FROM slot_videos s
  WHERE EXISTS (SELECT 1 FROM threads t WHERE t.run_id = s.run_id AND t.video_id = s.video_id)
  GROUP BY s.run_id, s.playlistId),
per_channel AS (
  SELECT c.run_id, c.channelName, coalesce(v.n, 0) AS n_video_rows, coalesce(m.n, 0) AS n_comment_rows
  FROM chosen c LEFT JOIN video_rows v ON v.run_id = c.run_id AND v.channelName = c.channelName
  LEFT JOIN comment_rows m ON m.run_id = c.run_id AND m.playlistId = c.playlistId)
SELECT run_id, channelName, CAST(n_video_rows AS BIGINT) AS n_video_rows, CAST(n_comment_rows AS BIGINT) AS n_comment_rows FROM per_channel
UNION ALL
SELECT run_id, NULL, CAST(sum(n_video_rows) AS BIGINT), CAST(sum(n_comment_rows) AS BIGINT) FROM per_channel GROUP BY run_id
