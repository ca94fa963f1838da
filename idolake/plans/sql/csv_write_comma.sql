-- csv_write_comma
SELECT * FROM mv_silver
