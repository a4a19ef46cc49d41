WITH comment_responses_latest AS (
  SELECT * FROM comment_responses
  QUALIFY row_number() OVER (PARTITION BY run_id, request_key, page_no ORDER BY fetched_at DESC) = 1)
SELECT DISTINCT run_id, request_key AS video_id FROM comment_responses_latest WHERE items IS NULL
