-- Distinct rule rows of the quality log with their layer, first id and copies.
SELECT split_part(tabla, '_', 1) AS layer, tabla, columna, regla, cumple, detalle,
       timezone('UTC', fecha_validacion) AS fecha_validacion,
       min(id) AS first_id, count(*) AS copies
FROM quality_log
GROUP BY ALL
