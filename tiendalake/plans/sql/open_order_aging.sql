-- uses: silver_orders
SELECT estado, grupo_dias_abierto, count(*) AS orders, min(dias_abierto) AS min_days,
       max(dias_abierto) AS max_days
FROM silver_orders WHERE grupo_dias_abierto IS NOT NULL
GROUP BY ALL
