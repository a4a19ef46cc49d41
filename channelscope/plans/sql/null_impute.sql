SELECT run_id, video_id, coalesce(description, 'N/A') AS description, coalesce(tags, 'N/A') AS tags,
  CASE WHEN regexp_full_match(viewCount, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(viewCount, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS viewCount,
  coalesce(CASE WHEN regexp_full_match(likeCount, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(likeCount, '^([+-]?[0-9]+)', 1) AS BIGINT) END, 0) AS likeCount,
  coalesce(CASE WHEN regexp_full_match(commentCount, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(commentCount, '^([+-]?[0-9]+)', 1) AS BIGINT) END, 0) AS commentCount,
  coalesce(CASE WHEN regexp_full_match(likeRatio, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(likeRatio AS DOUBLE)) THEN TRY_CAST(likeRatio AS DOUBLE) END, 0) AS likeRatio,
  coalesce(CASE WHEN regexp_full_match(commentRatio, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(commentRatio AS DOUBLE)) THEN TRY_CAST(commentRatio AS DOUBLE) END, 0) AS commentRatio
FROM video_snapshots
