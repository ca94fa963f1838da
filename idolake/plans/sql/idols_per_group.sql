-- idols_per_group
SELECT g.genre, g.id_group, g.nom_du_groupe, coalesce(i.n, 0) AS idols FROM gdim g
LEFT JOIN (SELECT regexp_replace(lower(group_name), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS k, count(*) AS n FROM idim WHERE group_name IS NOT NULL GROUP BY k) i ON g.nom_du_groupe = i.k
