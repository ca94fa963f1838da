-- longevity_factors
SELECT factor, level, count(*) AS groups, count(*) FILTER (WHERE act) AS active_groups, sum(chance) AS expected_active,
  sum(chance * (1 - chance)) AS variance, CASE WHEN sum(chance) > 0 THEN count(*) FILTER (WHERE act) / sum(chance) END AS ratio
FROM (
  SELECT *, avg(CASE WHEN act THEN 1.0::DOUBLE ELSE 0 END) OVER (PARTITION BY year) AS chance FROM (
    SELECT *, CASE WHEN regexp_full_match(t, '[0-9]{4}') THEN CAST(t AS BIGINT)
        WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}\.[0-9]{2}\.[0-9]{2}')
          THEN year(TRY_CAST(substr(t, 1, 4) || '-' || substr(t, 6, 2) || '-' || substr(t, 9, 2) AS DATE)) END AS year,
      coalesce(regexp_replace(lower(active), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = 'yes', false) AS act
    FROM (SELECT *, regexp_replace(debut, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t FROM gdim))) g,
  LATERAL (VALUES ('genre', g.genre), ('company', g.company), ('orig_members', CAST(g.orig_members AS VARCHAR)),
    ('has_videos', CASE WHEN g.nom_du_groupe IN (SELECT artist FROM vdim WHERE artist IS NOT NULL) THEN 'yes' ELSE 'no' END)) f(factor, level)
GROUP BY factor, level
