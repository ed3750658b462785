-- uses: bronze_orders, bronze_lines
WITH counts AS (
  SELECT 1 AS ordinal, 'bronze_compras' AS tabla, 'factura' AS columna, 'no_null' AS regla,
         'Registros Nulos' AS message, (SELECT count(*) FILTER (WHERE factura IS NULL) FROM bronze_orders) AS n
  UNION ALL SELECT 2, 'bronze_compras', 'factura', 'longitud_minima', 'IDs_cortos',
         (SELECT count(*) FILTER (WHERE length(factura) < 7) FROM bronze_orders)
  UNION ALL SELECT 3, 'bronze_compras', 'factura', 'duplicados', 'Registros Duplicados',
         (SELECT count(*) FROM (SELECT factura FROM bronze_orders GROUP BY factura HAVING count(*) > 1))
  UNION ALL SELECT 4, 'bronze_compras', 'fecha_creacion', 'no_null', 'fechas_Nulos',
         (SELECT count(*) FILTER (WHERE fecha_orden IS NULL) FROM bronze_orders)
  UNION ALL SELECT 5, 'bronze_detalles', 'factura', 'no_null', 'Facturas nulos',
         (SELECT count(*) FILTER (WHERE factura IS NULL) FROM bronze_lines)
  UNION ALL SELECT 6, 'bronze_detalles', 'producto', 'no_null', 'Productos nulos',
         (SELECT count(*) FILTER (WHERE producto IS NULL) FROM bronze_lines)
)
SELECT CAST((SELECT coalesce(max(id), 0) FROM quality_log) + ordinal AS BIGINT) AS id,
       tabla, columna, regla, n = 0 AS cumple, message || ': ' || CAST(n AS VARCHAR) AS detalle,
       TIMESTAMP '2025-06-17 00:00:00' AS fecha_validacion,
       CASE WHEN (SELECT max(n) FROM counts) = 0 THEN 'Validacion Exitosa' ELSE 'Falla Critica' END AS veredicto
FROM counts
