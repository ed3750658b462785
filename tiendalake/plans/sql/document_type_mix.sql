-- uses: silver_orders
SELECT periodo, tipo_documento, tipo_cliente, count(*) AS orders, count(DISTINCT cliente_id) AS customers
FROM silver_orders GROUP BY ALL
