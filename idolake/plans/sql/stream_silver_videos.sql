-- stream_silver_videos
SELECT * FROM mv_silver
