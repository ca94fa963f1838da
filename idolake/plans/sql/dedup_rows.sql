-- dedup_rows
SELECT * FROM mv_silver
