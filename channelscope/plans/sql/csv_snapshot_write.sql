SELECT run_id, video_id, channelTitle, title, description, tags, publishedAt, viewCount, likeCount, favouriteCount, commentCount, duration, definition, caption, publishDayName, durationSecs, tagsCount, likeRatio, commentRatio, titleLength
FROM video_snapshots
