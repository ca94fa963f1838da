-- groups_without_videos
SELECT genre, id_group, nom_du_groupe FROM gdim
WHERE nom_du_groupe IS NOT NULL AND nom_du_groupe NOT IN (SELECT artist FROM vdim WHERE artist IS NOT NULL)
