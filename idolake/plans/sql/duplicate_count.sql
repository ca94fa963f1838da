-- duplicate_count
SELECT 'boy_groups' AS table_name, (SELECT count(*) FROM bg_clean) - (SELECT count(*) FROM bg_silver) AS duplicates
UNION ALL SELECT 'girl_groups', (SELECT count(*) FROM gg_clean) - (SELECT count(*) FROM gg_silver)
UNION ALL SELECT 'idols', (SELECT count(*) FROM idol_clean) - (SELECT count(*) FROM idol_silver)
UNION ALL SELECT 'music_videos', (SELECT count(*) FROM mv_clean) - (SELECT count(*) FROM mv_silver)
