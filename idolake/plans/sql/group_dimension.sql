-- group_dimension
SELECT * FROM gdim
