-- uses: silver_orders, silver_lines
WITH counts AS (
  SELECT 1 AS ordinal, 'silver_compras' AS tabla, 'estado' AS columna, 'no_null_si_entregado' AS regla,
         'Registros Nulos' AS message,
         (SELECT count(*) FILTER (WHERE estado = 'Entregado' AND fecha_envio IS NULL) FROM silver_orders) AS n
  UNION ALL SELECT 2, 'silver_compras', 'fecha_envio', 'fecha_envio>=fecha_orden',
         'Registros con fecha_envio < fecha_orden (estado=''Entregado'')',
         (SELECT count(*) FILTER (WHERE estado = 'Entregado' AND fecha_envio < fecha_orden) FROM silver_orders)
  UNION ALL SELECT 3, 'silver_detalles', 'subtotal', 'subtotal>_0', 'Registros Nulos <= 0',
         (SELECT count(*) FILTER (WHERE subtotal <= 0 AND NOT isnan(subtotal)) FROM silver_lines)
)
SELECT CAST((SELECT coalesce(max(id), 0) FROM quality_log) + ordinal AS BIGINT) AS id,
       tabla, columna, regla, n = 0 AS cumple, message || ': ' || CAST(n AS VARCHAR) AS detalle,
       TIMESTAMP '2025-06-17 00:00:00' AS fecha_validacion,
       CASE WHEN (SELECT max(n) FROM counts) = 0 THEN 'Validacion Exitosa' ELSE 'Falla Critica' END AS veredicto
FROM counts
