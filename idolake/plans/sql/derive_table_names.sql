-- derive_table_names
SELECT blob_path, replace(blob_name, '.csv', '_delta') AS delta_name, split_part(blob_name, '.', 1) AS short_name,
  count(*) OVER (PARTITION BY layer, split_part(blob_name, '.', 1)) > 1 AS collides
FROM blob_inventory WHERE suffix(blob_name, '.csv')
