-- top_videos
SELECT row_number() OVER (ORDER BY vues DESC, id_video) AS rank, id_video, artist, lien_video, vues, likes
FROM vdim WHERE vues IS NOT NULL ORDER BY vues DESC, id_video LIMIT 10
