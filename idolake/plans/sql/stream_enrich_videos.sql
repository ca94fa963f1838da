-- stream_enrich_videos
SELECT * FROM enriched
