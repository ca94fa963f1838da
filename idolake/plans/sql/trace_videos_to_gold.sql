-- trace_videos_to_gold
SELECT line_no, id_video, outcome, CASE WHEN outcome = 'published' THEN n ELSE 0 END AS fact_rows FROM (
  SELECT c.line_no, v.id_video, g.n, CASE
      WHEN c.line_no > c.kept THEN 'duplicate'
      WHEN m.video_id IS NULL THEN 'no_video_id'
      WHEN m.video_id NOT IN (SELECT video_id FROM video_responses) THEN 'not_fetched'
      WHEN m.video_id NOT IN (SELECT video_id FROM latest) THEN 'no_metrics'
      WHEN coalesce(v.vues, 0) <= 0 THEN 'no_views'
      WHEN g.n IS NULL THEN 'no_group' ELSE 'published' END AS outcome
  FROM (SELECT line_no, min(line_no) OVER (PARTITION BY published, artist, song_name, native_song_name, director,
          video_url, video_type, release) AS kept FROM mv_clean) c
  JOIN vdim v ON v.line_no = c.kept
  JOIN mv_ids m ON m.line_no = c.kept
  LEFT JOIN (SELECT nom_du_groupe, count(*) AS n FROM gdim GROUP BY 1) g ON g.nom_du_groupe IS NOT DISTINCT FROM v.artist)
