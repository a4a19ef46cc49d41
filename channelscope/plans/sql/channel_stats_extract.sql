WITH items AS (
  SELECT DISTINCT run_id, item FROM (
    SELECT run_id, unnest(items) AS item FROM channel_responses WHERE items IS NOT NULL)
  WHERE item IS NOT NULL)
SELECT run_id, item.id AS channel_id, item.snippet.title AS channelName,
  CASE WHEN regexp_full_match(item.statistics.subscriberCount, '[0-9]+') THEN TRY_CAST(item.statistics.subscriberCount AS BIGINT) END AS subscribers,
  CASE WHEN regexp_full_match(item.statistics.viewCount, '[0-9]+') THEN TRY_CAST(item.statistics.viewCount AS BIGINT) END AS views,
  CASE WHEN regexp_full_match(item.statistics.videoCount, '[0-9]+') THEN TRY_CAST(item.statistics.videoCount AS BIGINT) END AS totalVideos,
  item.contentDetails.relatedPlaylists.uploads AS playlistId
FROM items
