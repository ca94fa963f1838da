-- video_dimension
SELECT * FROM vdim
