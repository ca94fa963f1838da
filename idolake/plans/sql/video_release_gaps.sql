-- video_release_gaps
SELECT genre, id_group, count(d) AS dates, CASE WHEN count(d) >= 2 THEN max(gap) END AS longest_gap_days FROM (
  SELECT genre, id_group, d, d - lag(d) OVER (PARTITION BY genre, id_group ORDER BY d) AS gap FROM (
    SELECT DISTINCT m.genre, m.id_group, CASE WHEN regexp_full_match(regexp_replace(m.published, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}')
      THEN TRY_CAST(replace(regexp_replace(m.published, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '/', '-') AS DATE) END AS d FROM matches m))
GROUP BY genre, id_group
