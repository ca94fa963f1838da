-- latest_video_metrics
SELECT * FROM latest
