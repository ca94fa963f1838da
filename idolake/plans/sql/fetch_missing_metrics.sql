-- fetch_missing_metrics
SELECT video_id, count(*) AS listings FROM mv_ids
WHERE video_id IS NOT NULL AND video_id NOT IN (SELECT video_id FROM latest) GROUP BY video_id
