SELECT run_id, 'publishedAt' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE publishedAt IS NULL) AS n_null,
  count(*) FILTER (WHERE publishedAt IS NOT NULL AND (CASE WHEN regexp_full_match(publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}') THEN timezone('UTC', try_strptime(publishedAt, '%Y-%m-%d %H:%M:%S%z')) END) IS NULL) AS n_bad
FROM video_snapshots GROUP BY run_id
UNION ALL
SELECT run_id, 'viewCount' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE viewCount IS NULL) AS n_null,
  count(*) FILTER (WHERE viewCount IS NOT NULL AND (CASE WHEN regexp_full_match(viewCount, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(viewCount, '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) AS n_bad
FROM video_snapshots GROUP BY run_id
UNION ALL
SELECT run_id, 'likeCount' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE likeCount IS NULL) AS n_null,
  count(*) FILTER (WHERE likeCount IS NOT NULL AND (CASE WHEN regexp_full_match(likeCount, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(likeCount, '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) AS n_bad
FROM video_snapshots GROUP BY run_id
UNION ALL
SELECT run_id, 'favouriteCount' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE favouriteCount IS NULL) AS n_null,
  count(*) FILTER (WHERE favouriteCount IS NOT NULL AND (CASE WHEN regexp_full_match(favouriteCount, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(favouriteCount, '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) AS n_bad
FROM video_snapshots GROUP BY run_id
UNION ALL
SELECT run_id, 'commentCount' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE commentCount IS NULL) AS n_null,
  count(*) FILTER (WHERE commentCount IS NOT NULL AND (CASE WHEN regexp_full_match(commentCount, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(commentCount, '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) AS n_bad
FROM video_snapshots GROUP BY run_id
UNION ALL
SELECT run_id, 'caption' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE caption IS NULL) AS n_null,
  count(*) FILTER (WHERE caption IS NOT NULL AND (CASE lower(caption) WHEN 'true' THEN true WHEN 'false' THEN false END) IS NULL) AS n_bad
FROM video_snapshots GROUP BY run_id
UNION ALL
SELECT run_id, 'durationSecs' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE durationSecs IS NULL) AS n_null,
  count(*) FILTER (WHERE durationSecs IS NOT NULL AND (CASE WHEN regexp_full_match(durationSecs, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(durationSecs AS DOUBLE)) THEN TRY_CAST(durationSecs AS DOUBLE) END) IS NULL) AS n_bad
FROM video_snapshots GROUP BY run_id
UNION ALL
SELECT run_id, 'tagsCount' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE tagsCount IS NULL) AS n_null,
  count(*) FILTER (WHERE tagsCount IS NOT NULL AND (CASE WHEN regexp_full_match(tagsCount, '[+-]?[0-9]+') THEN TRY_CAST(tagsCount AS INTEGER) END) IS NULL) AS n_bad
FROM video_snapshots GROUP BY run_id
UNION ALL
SELECT run_id, 'likeRatio' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE likeRatio IS NULL) AS n_null,
  count(*) FILTER (WHERE likeRatio IS NOT NULL AND (CASE WHEN regexp_full_match(likeRatio, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(likeRatio AS DOUBLE)) THEN TRY_CAST(likeRatio AS DOUBLE) END) IS NULL) AS n_bad
FROM video_snapshots GROUP BY run_id
UNION ALL
SELECT run_id, 'commentRatio' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE commentRatio IS NULL) AS n_null,
  count(*) FILTER (WHERE commentRatio IS NOT NULL AND (CASE WHEN regexp_full_match(commentRatio, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(commentRatio AS DOUBLE)) THEN TRY_CAST(commentRatio AS DOUBLE) END) IS NULL) AS n_bad
FROM video_snapshots GROUP BY run_id
UNION ALL
SELECT run_id, 'titleLength' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE titleLength IS NULL) AS n_null,
  count(*) FILTER (WHERE titleLength IS NOT NULL AND (CASE WHEN regexp_full_match(titleLength, '[+-]?[0-9]+') THEN TRY_CAST(titleLength AS INTEGER) END) IS NULL) AS n_bad
FROM video_snapshots GROUP BY run_id
