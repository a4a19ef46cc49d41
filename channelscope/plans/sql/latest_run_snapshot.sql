SELECT run_id, timezone('UTC', captured_at) AS captured_at, video_id, channelTitle, title, description, tags, publishedAt, viewCount, likeCount, favouriteCount, commentCount, duration, definition, caption, publishDayName, durationSecs, tagsCount, likeRatio, commentRatio, titleLength
FROM video_snapshots WHERE run_id = (SELECT run_id FROM video_snapshots ORDER BY captured_at DESC, run_id DESC LIMIT 1)
