SELECT run_id, video_id, CASE WHEN regexp_full_match(publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}') THEN timezone('UTC', try_strptime(publishedAt, '%Y-%m-%d %H:%M:%S%z')) END AS publishedAt FROM video_snapshots
