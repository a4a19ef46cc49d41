WITH vitems AS (
  SELECT DISTINCT run_id, item FROM (
    SELECT run_id, unnest(items) AS item FROM video_responses WHERE items IS NOT NULL)
  WHERE item IS NOT NULL)
SELECT run_id, item.id AS video_id,
  CAST(coalesce(len(item.snippet.tags), 0) AS INTEGER) AS tagsCount
FROM vitems
