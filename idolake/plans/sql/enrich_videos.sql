-- enrich_videos
SELECT * FROM enriched
