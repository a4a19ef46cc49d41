SELECT run_id, page_no, item.id AS video_id, item.snippet.channelTitle AS channelTitle FROM (
  SELECT run_id, page_no, unnest(items) AS item FROM video_responses WHERE items IS NOT NULL)
