-- stream_latest_metrics
SELECT * FROM latest
