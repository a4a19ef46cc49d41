WITH comment_responses_latest AS (
  SELECT * FROM comment_responses
  QUALIFY row_number() OVER (PARTITION BY run_id, request_key, page_no ORDER BY fetched_at DESC) = 1),
threads AS (
  SELECT run_id, request_key AS video_id,
         flatten(list(list_transform(items, lambda x: x.snippet.topLevelComment.snippet.textOriginal) ORDER BY page_no)) AS comments
  FROM comment_responses_latest WHERE items IS NOT NULL GROUP BY run_id, request_key)
SELECT run_id, video_id,
  CAST(len(comments) AS INTEGER) AS n_comments,
  CAST(len(list_filter(comments, lambda t: t IS NOT NULL AND regexp_full_match(t, '[ \t\n\r]*'))) AS INTEGER) AS n_blank,
  CASE WHEN len(list_filter(comments, lambda t: t IS NOT NULL)) > 0
       THEN CAST(list_sum(list_transform(list_filter(comments, lambda t: t IS NOT NULL), lambda t: length(t))) AS DOUBLE)
            / len(list_filter(comments, lambda t: t IS NOT NULL)) END AS avg_length
FROM threads
