-- uses: bronze_orders_landed
WITH flags AS (
  SELECT CAST(landed_at AS DATE) AS dia, factura IS NULL AS f1,
         length(factura) < 7 AS f2, fecha_orden IS NULL AS f4, false AS f5, false AS f6
  FROM bronze_orders_landed
  UNION ALL
  SELECT CAST(timezone('UTC', landed_at) AS DATE), false, false, false, Factura IS NULL, Producto IS NULL
  FROM order_lines
), daily AS (
  SELECT dia, count(*) FILTER (WHERE f1) AS c1, count(*) FILTER (WHERE f2) AS c2,
         count(*) FILTER (WHERE f4) AS c4, count(*) FILTER (WHERE f5) AS c5, count(*) FILTER (WHERE f6) AS c6
  FROM flags GROUP BY dia
), rules AS (
  SELECT * FROM (VALUES (1, 'bronze_compras', 'factura', 'no_null'),
                        (2, 'bronze_compras', 'factura', 'longitud_minima'),
                        (4, 'bronze_compras', 'fecha_creacion', 'no_null'),
                        (5, 'bronze_detalles', 'factura', 'no_null'),
                        (6, 'bronze_detalles', 'producto', 'no_null')) AS t(ordinal, tabla, columna, regla)
), long AS (
  SELECT dia, 1 AS ordinal, c1 AS n FROM daily UNION ALL SELECT dia, 2, c2 FROM daily
  UNION ALL SELECT dia, 4, c4 FROM daily UNION ALL SELECT dia, 5, c5 FROM daily
  UNION ALL SELECT dia, 6, c6 FROM daily
)
SELECT l.dia, r.tabla, r.columna, r.regla, CAST(l.n AS BIGINT) AS n, l.n = 0 AS cumple
FROM long l JOIN rules r USING (ordinal)
