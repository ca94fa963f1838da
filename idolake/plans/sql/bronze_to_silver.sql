-- bronze_to_silver
SELECT 'boy_groups' AS table_name, 'ok' AS status, (SELECT count(*) FROM bg_clean) AS rows_in,
  (SELECT count(*) FROM bg_clean) - (SELECT count(*) FROM bg_silver) AS duplicates, (SELECT count(*) FROM bg_silver) AS rows_out, CAST(NULL AS VARCHAR) AS error
UNION ALL SELECT 'girl_groups', 'ok', (SELECT count(*) FROM gg_clean), (SELECT count(*) FROM gg_clean) - (SELECT count(*) FROM gg_silver), (SELECT count(*) FROM gg_silver), NULL
UNION ALL SELECT 'idols', 'ok', (SELECT count(*) FROM idol_clean), (SELECT count(*) FROM idol_clean) - (SELECT count(*) FROM idol_silver), (SELECT count(*) FROM idol_silver), NULL
UNION ALL SELECT 'music_videos', 'ok', (SELECT count(*) FROM mv_clean), (SELECT count(*) FROM mv_clean) - (SELECT count(*) FROM mv_silver), (SELECT count(*) FROM mv_silver), NULL
