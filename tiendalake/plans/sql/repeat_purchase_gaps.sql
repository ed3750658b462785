-- uses: silver_orders
WITH o AS (
  SELECT cliente_id, factura, min(fecha_orden) AS fecha_orden
  FROM silver_orders
  WHERE cliente_id IS NOT NULL AND factura IS NOT NULL AND fecha_orden IS NOT NULL
  GROUP BY ALL
)
SELECT cliente_id, factura, fecha_orden,
       CAST(row_number() OVER w AS INTEGER) AS seq,
       CAST(fecha_orden - lag(fecha_orden) OVER w AS INTEGER) AS gap_days
FROM o
WINDOW w AS (PARTITION BY cliente_id ORDER BY fecha_orden, factura)
