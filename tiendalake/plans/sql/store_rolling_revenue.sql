-- uses: gold_fact
WITH d AS (
  SELECT tienda, fecha_orden AS dia, sum(coalesce(subtotal, 0)) AS revenue
  FROM gold_fact WHERE fecha_orden IS NOT NULL GROUP BY ALL
)
SELECT tienda, dia, revenue,
       sum(revenue) OVER (PARTITION BY tienda ORDER BY dia RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS revenue_7d
FROM d
