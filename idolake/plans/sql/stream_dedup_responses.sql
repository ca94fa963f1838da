-- stream_dedup_responses
SELECT DISTINCT video_id, fetched_at, landed_at, http_status, body, error FROM video_responses
