-- uses: order_customer_identity
SELECT cliente_id, count(*) AS orders, CAST(count(DISTINCT num_documento) AS INTEGER) AS documents,
       CAST(count(DISTINCT nombre_cliente) AS INTEGER) AS names
FROM order_customer_identity
WHERE cliente_id IS NOT NULL
GROUP BY cliente_id
HAVING count(DISTINCT num_documento) >= 2 OR count(DISTINCT nombre_cliente) >= 2
