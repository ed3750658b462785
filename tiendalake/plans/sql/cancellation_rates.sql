-- uses: silver_orders
SELECT metodo_pago, tipo_compra, count(*) AS orders,
       count(*) FILTER (WHERE estado = 'Cancelado') AS cancelled,
       count(*) FILTER (WHERE estado = 'Cancelado') / count(*) AS rate
FROM silver_orders GROUP BY ALL
