-- uses: silver_lines_landed
WITH declared AS (
  SELECT upper(trim(Factura)) AS factura, landed_at,
         CASE WHEN regexp_full_match(Subtotal, ' *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *') THEN TRY_CAST(trim(Subtotal) AS DOUBLE) END AS declared
  FROM store_orders WHERE Factura IS NOT NULL
), orders AS (
  SELECT factura, declared FROM declared
  QUALIFY row_number() OVER (PARTITION BY factura ORDER BY landed_at DESC, declared DESC NULLS LAST) = 1
), lines AS (
  SELECT factura, subtotal FROM silver_lines_landed WHERE detalle_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY detalle_id ORDER BY landed_at DESC, subtotal DESC NULLS LAST, factura DESC NULLS LAST) = 1
)
SELECT o.factura, o.declared, coalesce(sum(l.subtotal), 0) AS lines_total, count(l.factura) AS n_lines
FROM orders o LEFT JOIN lines l ON o.factura = l.factura
WHERE o.declared IS NOT NULL GROUP BY o.factura, o.declared
HAVING abs(o.declared - coalesce(sum(l.subtotal), 0)) > 0.005
