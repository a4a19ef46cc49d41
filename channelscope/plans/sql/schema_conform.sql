SELECT table_name, CAST(position AS INTEGER) AS position, column_name, data_type FROM (VALUES
  ('info', 1, 'video_id', 'string'),
  ('info', 2, 'channelTitle', 'string'),
  ('info', 3, 'title', 'string'),
  ('info', 4, 'definition_id', 'bigint'),
  ('info', 5, 'caption_id', 'bigint'),
  ('description', 1, 'video_id', 'string'),
  ('description', 2, 'description', 'string'),
  ('description', 3, 'tags', 'string'),
  ('count', 1, 'video_id', 'string'),
  ('count', 2, 'durationSecs', 'double'),
  ('count', 3, 'viewCount', 'bigint'),
  ('count', 4, 'likeCount', 'bigint'),
  ('count', 5, 'commentCount', 'bigint'),
  ('count', 6, 'tagsCount', 'int'),
  ('count', 7, 'likeRatio', 'double'),
  ('count', 8, 'commentRatio', 'double'),
  ('count', 9, 'titleLength', 'int'),
  ('publish_info', 1, 'video_id', 'string'),
  ('publish_info', 2, 'publishedAt', 'timestamp'),
  ('publish_info', 3, 'publishDayName', 'string'),
  ('definition', 1, 'definition', 'string'),
  ('definition', 2, 'definition_id', 'bigint'),
  ('caption', 1, 'caption', 'boolean'),
  ('caption', 2, 'caption_id', 'bigint')
) AS t(table_name, position, column_name, data_type)
