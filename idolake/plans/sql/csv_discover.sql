-- csv_discover
SELECT blob_path, layer, blob_name, size_bytes FROM blob_inventory WHERE suffix(blob_name, '.csv')
