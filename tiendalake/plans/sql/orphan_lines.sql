-- uses: silver_orders, silver_lines
SELECT 'line' AS kind, factura, detalle_id AS id, tienda
FROM silver_lines l
WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.factura = l.factura)
UNION ALL
SELECT 'order', factura, venta_id, CAST(NULL AS VARCHAR)
FROM silver_orders o
WHERE NOT EXISTS (SELECT 1 FROM silver_lines l WHERE l.factura = o.factura)
