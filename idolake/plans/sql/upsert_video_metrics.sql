-- upsert_video_metrics
SELECT * FROM enriched
