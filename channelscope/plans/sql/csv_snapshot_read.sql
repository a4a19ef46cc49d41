SELECT run_id,
  NULLIF(video_id, '') AS video_id,
  NULLIF(channelTitle, '') AS channelTitle,
  NULLIF(title, '') AS title,
  NULLIF(description, '') AS description,
  NULLIF(tags, '') AS tags,
  NULLIF(publishedAt, '') AS publishedAt,
  CASE WHEN regexp_full_match(viewCount, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(viewCount, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS viewCount,
  CASE WHEN regexp_full_match(likeCount, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(likeCount, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS likeCount,
  CASE WHEN regexp_full_match(favouriteCount, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(favouriteCount, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS favouriteCount,
  CASE WHEN regexp_full_match(commentCount, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(commentCount, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS commentCount,
  NULLIF(duration, '') AS duration,
  NULLIF(definition, '') AS definition,
  CASE lower(caption) WHEN 'true' THEN true WHEN 'false' THEN false END AS caption,
  NULLIF(publishDayName, '') AS publishDayName,
  CASE WHEN regexp_full_match(durationSecs, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(durationSecs AS DOUBLE)) THEN TRY_CAST(durationSecs AS DOUBLE) END AS durationSecs,
  CASE WHEN regexp_full_match(tagsCount, '[+-]?[0-9]+') THEN TRY_CAST(tagsCount AS INTEGER) END AS tagsCount,
  CASE WHEN regexp_full_match(likeRatio, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(likeRatio AS DOUBLE)) THEN TRY_CAST(likeRatio AS DOUBLE) END AS likeRatio,
  CASE WHEN regexp_full_match(commentRatio, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(commentRatio AS DOUBLE)) THEN TRY_CAST(commentRatio AS DOUBLE) END AS commentRatio,
  CASE WHEN regexp_full_match(titleLength, '[+-]?[0-9]+') THEN TRY_CAST(titleLength AS INTEGER) END AS titleLength
FROM video_snapshots
