-- recover_link_metrics
SELECT k.line_no, k.video_id, k.clean_id, l.views, l.likes, l.comments
FROM (
  SELECT line_no, video_id, NULLIF(CASE
      WHEN host = 'vidstream.example' OR ends_with(host, '.vidstream.example') THEN
        CASE WHEN len(v_values) > 0 THEN substr(v_values[1], 3)
             WHEN starts_with(place, '/embed/') THEN split_part(substr(place, 8), '/', 1) END
      WHEN host = 'vids.example' OR ends_with(host, '.vids.example') THEN split_part(substr(place, 2), '/', 1) END, '') AS clean_id
  FROM (
    SELECT *, split_part(tail, '?', 1) AS place,
      list_filter(string_split(CASE WHEN contains(tail, '?') THEN substr(tail, strpos(tail, '?') + 1) ELSE '' END, '&'),
                  lambda p: starts_with(p, 'v=')) AS v_values
    FROM (
      SELECT *, lower(regexp_extract(rest, '^[^/?#]*')) AS host,
        split_part(substr(rest, length(regexp_extract(rest, '^[^/?#]*')) + 1), '#', 1) AS tail
      FROM (
        SELECT line_no, video_id, CASE WHEN contains(link, '://') THEN substr(link, strpos(link, '://') + 3) END AS rest
        FROM (SELECT *, regexp_replace(video_url, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS link FROM mv_ids))))) k
JOIN latest l ON l.video_id = k.clean_id
WHERE k.video_id IS NULL OR k.video_id NOT IN (SELECT video_id FROM latest)
