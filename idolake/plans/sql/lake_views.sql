-- Shared views of the lake, stated directly in SQL: null tokens mapped,
-- silver (first copy kept), parsed responses, latest metrics, enrichment and
-- the star schema.  Each query file below is appended to this WITH clause.
WITH
bg_clean AS (
  SELECT line_no,
    CASE WHEN name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE name END AS name,
    CASE WHEN short_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE short_name END AS short_name,
    CASE WHEN native_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE native_name END AS native_name,
    CASE WHEN debut IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE debut END AS debut,
    CASE WHEN company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE company END AS company,
    members, orig_members,
    CASE WHEN active IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE active END AS active
  FROM boy_groups),
gg_clean AS (
  SELECT line_no,
    CASE WHEN name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE name END AS name,
    CASE WHEN short_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE short_name END AS short_name,
    CASE WHEN native_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE native_name END AS native_name,
    CASE WHEN debut IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE debut END AS debut,
    CASE WHEN company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE company END AS company,
    CASE WHEN members IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE members END AS members,
    orig_members,
    CASE WHEN active IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE active END AS active,
    CASE WHEN fanclub_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE fanclub_name END AS fanclub_name
  FROM girl_groups),
idol_clean AS (
  SELECT line_no,
    CASE WHEN stage_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE stage_name END AS stage_name,
    CASE WHEN full_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE full_name END AS full_name,
    CASE WHEN native_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE native_name END AS native_name,
    CASE WHEN native_stage_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE native_stage_name END AS native_stage_name,
    CASE WHEN birth_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE birth_date END AS birth_date,
    CASE WHEN group_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE group_name END AS group_name,
    CASE WHEN country IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE country END AS country,
    CASE WHEN birthplace IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE birthplace END AS birthplace,
    CASE WHEN other_group IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE other_group END AS other_group,
    CASE WHEN gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE gender END AS gender,
    height_cm
  FROM idols),
mv_clean AS (
  SELECT line_no,
    CASE WHEN published IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE published END AS published,
    CASE WHEN artist IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE artist END AS artist,
    CASE WHEN song_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE song_name END AS song_name,
    CASE WHEN native_song_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE native_song_name END AS native_song_name,
    CASE WHEN director IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE director END AS director,
    CASE WHEN video_url IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE video_url END AS video_url,
    CASE WHEN video_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE video_type END AS video_type,
    CASE WHEN release IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE release END AS release
  FROM music_videos),
bg_silver AS (SELECT min(line_no) AS line_no, name, short_name, native_name, debut, company, members, orig_members, active FROM bg_clean GROUP BY ALL),
gg_silver AS (SELECT min(line_no) AS line_no, name, short_name, native_name, debut, company, members, orig_members, active, fanclub_name FROM gg_clean GROUP BY ALL),
idol_silver AS (SELECT min(line_no) AS line_no, stage_name, full_name, native_name, native_stage_name, birth_date, group_name, country, birthplace, other_group, gender, height_cm FROM idol_clean GROUP BY ALL),
mv_silver AS (SELECT min(line_no) AS line_no, published, artist, song_name, native_song_name, director, video_url, video_type, release FROM mv_clean GROUP BY ALL),
mv_ids AS (
  SELECT *, NULLIF(CASE WHEN contains(video_url, 'vidstream.example') THEN string_split(video_url, 'v=')[-1]
                        WHEN contains(video_url, 'vids.example') THEN string_split(video_url, '/')[-1] END, '') AS video_id
  FROM mv_silver),
resp_keys AS (
  SELECT *,
    http_status = 200 AND json_type(j) = 'OBJECT' AS is_obj,
    json_type(j, '$.items') AS items_type,
    CASE WHEN json_type(j, '$.items') = 'ARRAY' THEN json_array_length(j, '$.items') END AS n_items,
    json_type(j, '$.items[0].statistics') AS stats_type,
    json_type(j, '$.items[0].statistics.viewCount') AS t_v,
    json_extract_string(j, '$.items[0].statistics.viewCount') AS s_v,
    json_type(j, '$.items[0].statistics.likeCount') AS t_l,
    json_extract_string(j, '$.items[0].statistics.likeCount') AS s_l,
    json_type(j, '$.items[0].statistics.commentCount') AS t_c,
    json_extract_string(j, '$.items[0].statistics.commentCount') AS s_c
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM video_responses)),
resp_counts AS (
  SELECT *,
    CASE WHEN t_v IS NULL THEN 0 WHEN t_v IN ('BIGINT', 'UBIGINT') OR (t_v = 'VARCHAR' AND regexp_full_match(s_v, '[+-]?[0-9]+')) THEN TRY_CAST(s_v AS BIGINT) END AS cv,
    CASE WHEN t_l IS NULL THEN 0 WHEN t_l IN ('BIGINT', 'UBIGINT') OR (t_l = 'VARCHAR' AND regexp_full_match(s_l, '[+-]?[0-9]+')) THEN TRY_CAST(s_l AS BIGINT) END AS cl,
    CASE WHEN t_c IS NULL THEN 0 WHEN t_c IN ('BIGINT', 'UBIGINT') OR (t_c = 'VARCHAR' AND regexp_full_match(s_c, '[+-]?[0-9]+')) THEN TRY_CAST(s_c AS BIGINT) END AS cc
  FROM resp_keys),
parsed AS (
  SELECT video_id, fetched_at, landed_at, http_status,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_' || coalesce(CAST(http_status AS VARCHAR), 'null')
         WHEN NOT coalesce(is_obj, false) THEN 'malformed_json'
         WHEN items_type IS DISTINCT FROM 'ARRAY' OR n_items = 0 THEN 'no_items'
         WHEN stats_type IS DISTINCT FROM 'OBJECT' THEN 'no_statistics'
         WHEN cv IS NULL OR cl IS NULL OR cc IS NULL THEN 'bad_counter' END AS reason,
    cv, cl, cc
  FROM resp_counts),
parsed_stats AS (
  SELECT video_id, fetched_at, landed_at, http_status, reason, reason IS NULL AS usable,
    CASE WHEN reason IS NULL THEN cv END AS views,
    CASE WHEN reason IS NULL THEN cl END AS likes,
    CASE WHEN reason IS NULL THEN cc END AS comments
  FROM parsed),
latest AS (
  SELECT video_id, fetched_at, views, likes, comments, responses FROM (
    SELECT *, count(*) OVER (PARTITION BY video_id) AS responses,
      row_number() OVER (PARTITION BY video_id ORDER BY usable DESC, fetched_at DESC, landed_at DESC, views DESC, likes DESC, comments DESC) AS rn
    FROM parsed_stats) WHERE rn = 1 AND usable),
enriched AS (
  SELECT m.line_no, m.published, m.artist, m.song_name, m.native_song_name, m.director, m.video_url,
         m.video_type, m.release, l.views, l.likes, l.comments
  FROM mv_ids m LEFT JOIN latest l ON m.video_id = l.video_id),
vdim AS (
  SELECT row_number() OVER (ORDER BY line_no) AS id_video, line_no, published,
    regexp_replace(lower(artist), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS artist,
    song_name, native_song_name, director, video_url AS lien_video, video_type, release,
    views AS vues, likes, comments,
    CASE WHEN views > 0 THEN CAST(likes AS DOUBLE) / views END AS ratio_engagement
  FROM enriched),
gdim AS (
  SELECT 'Boy Group' AS genre, row_number() OVER (ORDER BY line_no) AS id_group, line_no,
    regexp_replace(lower(name), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS nom_du_groupe,
    short_name, native_name, debut, company, CAST(members AS VARCHAR) AS members, orig_members, active,
    CAST(NULL AS VARCHAR) AS fanclub_name
  FROM bg_silver
  UNION ALL
  SELECT 'Girl Group', row_number() OVER (ORDER BY line_no), line_no,
    regexp_replace(lower(name), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),
    short_name, native_name, debut, company, members, orig_members, active, fanclub_name
  FROM gg_silver),
idim AS (
  SELECT row_number() OVER (ORDER BY line_no) AS id_idol, line_no, stage_name AS nom_idol, full_name,
    native_name, native_stage_name, birth_date, group_name, country, birthplace, other_group, gender, height_cm
  FROM idol_silver),
matches AS (
  SELECT v.id_video, g.genre, g.id_group, g.nom_du_groupe, v.vues, v.likes, v.ratio_engagement,
         v.lien_video, v.published, g.company, g.debut
  FROM vdim v JOIN gdim g ON v.artist IS NOT DISTINCT FROM g.nom_du_groupe),
complete AS (
  SELECT * FROM matches WHERE vues IS NOT NULL AND likes IS NOT NULL AND ratio_engagement IS NOT NULL),
years AS (
  SELECT *,
    CASE WHEN regexp_full_match(t, '[0-9]{4}') THEN CAST(t AS BIGINT)
         WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}\.[0-9]{2}\.[0-9]{2}')
           THEN year(TRY_CAST(substr(t, 1, 4) || '-' || substr(t, 6, 2) || '-' || substr(t, 9, 2) AS DATE)) END AS year
  FROM (SELECT *, regexp_replace(published, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t FROM vdim)),
complete_years AS (
  SELECT c.*, y.year FROM complete c JOIN years y USING (id_video))
