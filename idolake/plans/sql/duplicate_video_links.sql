-- duplicate_video_links
SELECT video_id, count(*) AS listings, count(DISTINCT regexp_replace(lower(artist), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS artists FROM mv_ids
WHERE video_id IS NOT NULL GROUP BY video_id HAVING count(*) >= 2
