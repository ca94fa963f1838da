-- preview_rows
SELECT * FROM mv_clean ORDER BY line_no LIMIT 5
