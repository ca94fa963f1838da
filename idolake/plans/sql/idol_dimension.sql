-- idol_dimension
SELECT * FROM idim
