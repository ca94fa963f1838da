-- build_star
SELECT id_video, nom_du_groupe, vues, likes, ratio_engagement, lien_video FROM complete
