WITH chan_items AS (
  SELECT run_id, page_no, fetched_at, pos, item FROM (
    SELECT run_id, page_no, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS pos
    FROM channel_responses WHERE items IS NOT NULL)
  WHERE item IS NOT NULL),
allowed AS (
  SELECT run_id, page_no, fetched_at, pos, item.id AS channel_id, item.snippet.title AS channelName,
         item.contentDetails.relatedPlaylists.uploads AS playlistId
  FROM chan_items WHERE item.id IN (SELECT channel_id FROM tracked_channels))
SELECT DISTINCT run_id, channel_id, channelName FROM allowed
