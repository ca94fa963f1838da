-- parse_video_statistics
SELECT video_id, fetched_at, landed_at, views, likes, comments, usable FROM parsed_stats
