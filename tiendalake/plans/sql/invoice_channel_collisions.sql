-- uses: bronze_orders
SELECT upper(trim(factura)) AS factura_norm,
       count(*) FILTER (WHERE tipo_compra = 'Presencial') AS store_rows,
       count(*) FILTER (WHERE tipo_compra = 'Online') AS online_rows,
       count(DISTINCT factura) AS raw_values, count(DISTINCT venta_id) AS sales
FROM bronze_orders
WHERE factura IS NOT NULL
GROUP BY 1
HAVING count(*) FILTER (WHERE tipo_compra = 'Presencial') > 0 AND count(*) FILTER (WHERE tipo_compra = 'Online') > 0
