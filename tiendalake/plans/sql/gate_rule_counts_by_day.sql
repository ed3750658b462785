-- uses: bronze_orders_landed, silver_lines_landed
WITH days AS (
  SELECT CAST(timezone('UTC', landed_at) AS DATE) AS dia FROM store_orders
  UNION SELECT CAST(timezone('UTC', landed_at) AS DATE) FROM online_orders
  UNION SELECT CAST(timezone('UTC', landed_at) AS DATE) FROM order_lines
), orders AS (
  SELECT CAST(landed_at AS DATE) AS dia, factura, fecha_orden, trim(estado) AS estado,
         CASE WHEN regexp_full_match(fecha_orden, '(?s)([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T].*)?')
              THEN TRY_CAST(regexp_extract(fecha_orden, '^([0-9]{4})-', 1) || '-' ||
                            lpad(regexp_extract(fecha_orden, '^[0-9]{4}-([0-9]{1,2})-', 1), 2, '0') || '-' ||
                            lpad(regexp_extract(fecha_orden, '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), 2, '0') AS DATE) END AS ordered,
         CASE WHEN regexp_full_match(fecha_envio, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST('20' || substr(fecha_envio, 7, 2) || '-' || substr(fecha_envio, 4, 2) || '-' ||
                            substr(fecha_envio, 1, 2) AS DATE) END AS shipped
  FROM bronze_orders_landed
), counts AS (
  SELECT dia, 'bronze_compras' AS tabla, 'factura' AS columna, 'no_null' AS regla, count(*) FILTER (WHERE factura IS NULL) AS n FROM orders GROUP BY dia
  UNION ALL SELECT dia, 'bronze_compras', 'factura', 'longitud_minima', count(*) FILTER (WHERE length(factura) < 7) FROM orders GROUP BY dia
  UNION ALL SELECT dia, 'bronze_compras', 'factura', 'duplicados', count(*) FROM (
    SELECT dia FROM orders QUALIFY row_number() OVER (PARTITION BY factura ORDER BY dia) = 2) GROUP BY dia
  UNION ALL SELECT dia, 'bronze_compras', 'fecha_creacion', 'no_null', count(*) FILTER (WHERE fecha_orden IS NULL) FROM orders GROUP BY dia
  UNION ALL SELECT CAST(landed_at AS DATE) AS dia, 'bronze_detalles', 'factura', 'no_null', count(*) FILTER (WHERE factura IS NULL)
    FROM silver_lines_landed GROUP BY 1
  UNION ALL SELECT CAST(landed_at AS DATE) AS dia, 'bronze_detalles', 'producto', 'no_null', count(*) FILTER (WHERE producto IS NULL)
    FROM silver_lines_landed GROUP BY 1
  UNION ALL SELECT dia, 'silver_compras', 'estado', 'no_null_si_entregado',
    count(*) FILTER (WHERE regexp_full_match(estado, '[+]?0*5') AND shipped IS NULL) FROM orders GROUP BY dia
  UNION ALL SELECT dia, 'silver_compras', 'fecha_envio', 'fecha_envio>=fecha_orden',
    count(*) FILTER (WHERE regexp_full_match(estado, '[+]?0*5') AND shipped < ordered) FROM orders GROUP BY dia
  UNION ALL SELECT CAST(landed_at AS DATE) AS dia, 'silver_detalles', 'subtotal', 'subtotal>_0', count(*) FILTER (WHERE subtotal <= 0)
    FROM silver_lines_landed GROUP BY 1
), logged AS (
  SELECT CAST(timezone('UTC', fecha_validacion) AS DATE) AS dia, tabla, columna, regla, CAST(regexp_extract(detalle, ': ([0-9]+)$', 1) AS BIGINT) AS logged_n
  FROM quality_log
  QUALIFY row_number() OVER (PARTITION BY CAST(timezone('UTC', fecha_validacion) AS DATE), tabla, columna, regla ORDER BY fecha_validacion DESC, id DESC) = 1
)
SELECT d.dia, r.tabla, r.columna, r.regla, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS n, coalesce(sum(c.n), 0) = 0 AS cumple, any_value(l.logged_n) AS logged_n
FROM days d CROSS JOIN (SELECT DISTINCT tabla, columna, regla FROM counts) r
LEFT JOIN counts c ON c.dia <= d.dia AND c.tabla = r.tabla AND c.columna = r.columna AND c.regla = r.regla
LEFT JOIN logged l ON l.dia = d.dia AND l.tabla = r.tabla AND l.columna = r.columna AND l.regla = r.regla
GROUP BY d.dia, r.tabla, r.columna, r.regla
