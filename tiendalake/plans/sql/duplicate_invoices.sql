-- uses: bronze_orders
SELECT upper(trim(factura)) AS factura_norm, count(*) AS n_rows,
       count(DISTINCT factura) + max(CAST(factura IS NULL AS INTEGER)) AS n_raw_values,
       CAST(count(DISTINCT tipo_compra) AS INTEGER) AS n_channels,
       count(DISTINCT venta_id) AS n_sales
FROM bronze_orders
GROUP BY 1
HAVING count(*) >= 2
