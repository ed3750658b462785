WITH rows AS (
  SELECT 'store_orders' AS source, CAST(timezone('UTC', landed_at) AS DATE) AS dia, Factura AS invoice
  FROM store_orders
  UNION ALL
  SELECT 'online_orders', CAST(timezone('UTC', landed_at) AS DATE),
         CASE WHEN CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END
              THEN json_extract_string(record, '$.Factura') END
  FROM online_orders
  UNION ALL
  SELECT 'order_lines', CAST(timezone('UTC', landed_at) AS DATE), Factura FROM order_lines
)
SELECT source, dia, count(*) AS rows, count(DISTINCT invoice) AS invoices
FROM rows GROUP BY source, dia
