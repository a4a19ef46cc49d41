WITH chan_items AS (
  SELECT run_id, page_no, fetched_at, pos, item FROM (
    SELECT run_id, page_no, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS pos
    FROM channel_responses WHERE items IS NOT NULL)
  WHERE item IS NOT NULL),
allowed AS (
  SELECT run_id, page_no, fetched_at, pos, item.id AS channel_id, item.snippet.title AS channelName,
         item.contentDetails.relatedPlaylists.uploads AS playlistId
  FROM chan_items WHERE item.id IN (SELECT channel_id FROM tracked_channels)),
chosen AS (
  SELECT run_id, channelName, playlistId FROM allowed WHERE channelName IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, channelName
                             ORDER BY page_no, pos, fetched_at, playlistId NULLS FIRST) = 1),
playlist_responses_latest AS (
  SELECT * FROM playlist_responses
  QUALIFY row_number() OVER (PARTITION BY run_id, request_key, page_no ORDER BY fetched_at DESC) = 1),
entries AS (
  SELECT run_id, playlistId, page_no, CAST(pos AS INTEGER) AS pos, entry.contentDetails.videoId AS video_id FROM (
    SELECT run_id, request_key AS playlistId, page_no, unnest(items) AS entry, generate_subscripts(items, 1) - 1 AS pos
    FROM playlist_responses_latest WHERE items IS NOT NULL)),
capped AS (SELECT * FROM entries WHERE (page_no = 0 AND pos < 5) OR (page_no BETWEEN 1 AND 4)),
chosen_entries AS (
  SELECT e.run_id, e.playlistId, e.page_no, e.pos, e.video_id, c.channelName
  FROM capped e JOIN chosen c ON e.run_id = c.run_id AND e.playlistId = c.playlistId
  WHERE e.video_id IS NOT NULL),
vitems AS (
  SELECT DISTINCT run_id, item FROM (
    SELECT run_id, unnest(items) AS item FROM video_responses WHERE items IS NOT NULL)
  WHERE item IS NOT NULL),
joined AS (
  SELECT e.*, v.item FROM chosen_entries e JOIN vitems v ON v.run_id = e.run_id AND v.item.id = e.video_id),
newest_run AS (SELECT run_id FROM run_manifests ORDER BY captured_at DESC, run_id DESC LIMIT 1),
enriched AS (
  SELECT run_id,
    item.id AS video_id,
    item.snippet.channelTitle AS channelTitle,
    item.snippet.title AS title,
    item.snippet.description AS description,
    CAST(to_json(item.snippet.tags) AS VARCHAR) AS tags,
    CASE WHEN regexp_full_match(item.snippet.publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(item.snippet.publishedAt, '%Y-%m-%dT%H:%M:%SZ') END AS publishedAt,
    CASE WHEN regexp_full_match(item.statistics.viewCount, '[0-9]+') THEN TRY_CAST(item.statistics.viewCount AS BIGINT) END AS viewCount,
    CASE WHEN regexp_full_match(item.statistics.likeCount, '[0-9]+') THEN TRY_CAST(item.statistics.likeCount AS BIGINT) END AS likeCount,
    CASE WHEN regexp_full_match(item.statistics.favouriteCount, '[0-9]+') THEN TRY_CAST(item.statistics.favouriteCount AS BIGINT) END AS favouriteCount,
    CASE WHEN regexp_full_match(item.statistics.commentCount, '[0-9]+') THEN TRY_CAST(item.statistics.commentCount AS BIGINT) END AS commentCount,
    item.contentDetails.duration AS duration,
    item.contentDetails.definition AS definition,
    CASE lower(item.contentDetails.caption) WHEN 'true' THEN true WHEN 'false' THEN false END AS caption,
    dayname(CASE WHEN regexp_full_match(item.snippet.publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(item.snippet.publishedAt, '%Y-%m-%dT%H:%M:%SZ') END) AS publishDayName,
    CASE WHEN regexp_matches(item.contentDetails.duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$') AND regexp_matches(item.contentDetails.duration, '[WDHMS]$') THEN coalesce(TRY_CAST(regexp_extract(item.contentDetails.duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$', 1) AS DOUBLE), 0) * 604800 + coalesce(TRY_CAST(regexp_extract(item.contentDetails.duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$', 2) AS DOUBLE), 0) * 86400 + coalesce(TRY_CAST(regexp_extract(item.contentDetails.duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$', 3) AS DOUBLE), 0) * 3600 + coalesce(TRY_CAST(regexp_extract(item.contentDetails.duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$', 4) AS DOUBLE), 0) * 60 + coalesce(TRY_CAST(regexp_extract(item.contentDetails.duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$', 5) AS DOUBLE), 0) * 1 END AS durationSecs,
    CAST(coalesce(len(item.snippet.tags), 0) AS INTEGER) AS tagsCount,
    CAST(CASE WHEN regexp_full_match(item.statistics.likeCount, '[0-9]+') THEN TRY_CAST(item.statistics.likeCount AS BIGINT) END AS DOUBLE) / CAST(NULLIF(CASE WHEN regexp_full_match(item.statistics.viewCount, '[0-9]+') THEN TRY_CAST(item.statistics.viewCount AS BIGINT) END, 0) AS DOUBLE) * 1000 AS likeRatio,
    CAST(CASE WHEN regexp_full_match(item.statistics.commentCount, '[0-9]+') THEN TRY_CAST(item.statistics.commentCount AS BIGINT) END AS DOUBLE) / CAST(NULLIF(CASE WHEN regexp_full_match(item.statistics.viewCount, '[0-9]+') THEN TRY_CAST(item.statistics.viewCount AS BIGINT) END, 0) AS DOUBLE) * 1000 AS commentRatio,
    CAST(length(item.snippet.title) AS INTEGER) AS titleLength
  FROM joined WHERE run_id = (SELECT run_id FROM newest_run)),
clean AS (
  SELECT DISTINCT run_id, NULLIF(video_id, '') AS video_id, NULLIF(channelTitle, '') AS channelTitle, NULLIF(title, '') AS title,
    coalesce(NULLIF(description, ''), 'N/A') AS description, coalesce(NULLIF(tags, ''), 'N/A') AS tags,
    publishedAt, viewCount, coalesce(likeCount, 0) AS likeCount, coalesce(commentCount, 0) AS commentCount,
    NULLIF(definition, '') AS definition, caption, NULLIF(publishDayName, '') AS publishDayName,
    coalesce(durationSecs, CASE WHEN regexp_matches(NULLIF(duration, ''), '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$') AND regexp_matches(NULLIF(duration, ''), '[WDHMS]$') THEN coalesce(TRY_CAST(regexp_extract(NULLIF(duration, ''), '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$', 1) AS DOUBLE), 0) * 604800 + coalesce(TRY_CAST(regexp_extract(NULLIF(duration, ''), '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$', 2) AS DOUBLE), 0) * 86400 + coalesce(TRY_CAST(regexp_extract(NULLIF(duration, ''), '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$', 3) AS DOUBLE), 0) * 3600 + coalesce(TRY_CAST(regexp_extract(NULLIF(duration, ''), '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$', 4) AS DOUBLE), 0) * 60 + coalesce(TRY_CAST(regexp_extract(NULLIF(duration, ''), '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$', 5) AS DOUBLE), 0) * 1 END) AS durationSecs, tagsCount,
    coalesce(likeRatio, 0) AS likeRatio, coalesce(commentRatio, 0) AS commentRatio, titleLength
  FROM enriched),
definition_dim AS (
  SELECT definition, CAST(row_number() OVER (ORDER BY definition NULLS LAST) AS BIGINT) AS definition_id
  FROM (SELECT DISTINCT definition FROM clean)),
caption_dim AS (
  SELECT caption, CAST(row_number() OVER (ORDER BY caption NULLS LAST) AS BIGINT) AS caption_id
  FROM (SELECT DISTINCT caption FROM clean)),
info_rows AS (SELECT DISTINCT video_id, channelTitle, title, definition, caption FROM clean),
info AS (
  SELECT i.video_id, i.channelTitle, i.title, d.definition_id, c.caption_id
  FROM info_rows i JOIN definition_dim d ON i.definition = d.definition JOIN caption_dim c ON i.caption = c.caption),
description_t AS (SELECT DISTINCT video_id, description, tags FROM clean),
count_t AS (SELECT DISTINCT video_id, durationSecs, viewCount, likeCount, commentCount, tagsCount, likeRatio, commentRatio, titleLength FROM clean),
publish_info AS (SELECT DISTINCT video_id, publishedAt, publishDayName FROM clean)
SELECT (SELECT run_id FROM newest_run) AS run_id, table_name, n_rows FROM (
SELECT 'info' AS table_name, count(*) AS n_rows, 5 AS n_columns FROM info
UNION ALL SELECT 'description', count(*), 3 FROM description_t
UNION ALL SELECT 'count', count(*), 9 FROM count_t
UNION ALL SELECT 'publish_info', count(*), 3 FROM publish_info
UNION ALL SELECT 'definition', count(*), 2 FROM definition_dim
UNION ALL SELECT 'caption', count(*), 2 FROM caption_dim)
