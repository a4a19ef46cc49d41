SELECT run_id, timezone('UTC', captured_at) AS captured_at, video_id, channelTitle, title, description, tags, publishedAt, viewCount, likeCount, commentCount, definition, caption, publishDayName, durationSecs, tagsCount, likeRatio, commentRatio, titleLength
FROM video_snapshots
