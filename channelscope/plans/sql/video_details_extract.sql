WITH vitems AS (
  SELECT DISTINCT run_id, item FROM (
    SELECT run_id, unnest(items) AS item FROM video_responses WHERE items IS NOT NULL)
  WHERE item IS NOT NULL)
SELECT run_id, item.id AS video_id,
  item.snippet.channelTitle AS channelTitle,
  item.snippet.title AS title,
  item.snippet.description AS description,
  item.snippet.tags AS tags,
  item.snippet.publishedAt AS publishedAt,
  item.statistics.viewCount AS viewCount,
  item.statistics.likeCount AS likeCount,
  item.statistics.favouriteCount AS favouriteCount,
  item.statistics.commentCount AS commentCount,
  item.contentDetails.duration AS duration,
  item.contentDetails.definition AS definition,
  item.contentDetails.caption AS caption
FROM vitems
