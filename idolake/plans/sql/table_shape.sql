-- table_shape
SELECT 'boy_groups' AS table_name, (SELECT count(*) FROM bg_silver) AS rows, 9 AS columns
UNION ALL SELECT 'girl_groups', (SELECT count(*) FROM gg_silver), 10
UNION ALL SELECT 'idols', (SELECT count(*) FROM idol_silver), 12
UNION ALL SELECT 'music_videos', (SELECT count(*) FROM mv_silver), 9
