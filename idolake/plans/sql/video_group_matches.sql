-- video_group_matches
SELECT id_video, genre, id_group, nom_du_groupe, vues, likes, ratio_engagement FROM matches
