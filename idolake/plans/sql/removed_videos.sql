-- removed_videos
SELECT t.video_id, min(t.fetched_at) FILTER (WHERE gone AND rank > last_there) AS gone_since, any_value(l.views) AS last_views,
  any_value(m.listings) AS listings
FROM (
  SELECT *, coalesce(max(CASE WHEN NOT gone THEN rank END) OVER (PARTITION BY video_id), 0) AS last_there FROM (
    SELECT *, dense_rank() OVER (PARTITION BY video_id ORDER BY fetched_at, landed_at, NOT gone) AS rank FROM (
      SELECT p.video_id, p.fetched_at, p.landed_at, reason IS NOT NULL AS gone FROM parsed p WHERE reason IS NULL OR http_status = 404
      UNION ALL
      SELECT video_id, fetched_at, landed_at, true FROM resp_keys WHERE is_obj AND items_type = 'ARRAY' AND json_array_length(j, '$.items') = 0))) t
JOIN (SELECT video_id, count(*) AS listings FROM mv_ids GROUP BY 1) m ON m.video_id = t.video_id
LEFT JOIN latest l ON l.video_id = t.video_id
GROUP BY t.video_id HAVING count(*) FILTER (WHERE gone AND rank > last_there) > 0
