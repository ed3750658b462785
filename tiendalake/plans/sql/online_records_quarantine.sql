SELECT file_path, timezone('UTC', landed_at) AS landed_at, record
FROM online_orders
WHERE NOT CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END
