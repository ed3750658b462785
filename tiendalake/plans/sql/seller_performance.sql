-- uses: silver_orders, gold_fact
WITH o AS (
  SELECT vendedor, periodo, count(*) AS orders,
         count(*) FILTER (WHERE estado = 'Cancelado') AS cancelled,
         count(*) FILTER (WHERE estado = 'Entregado') AS delivered
  FROM silver_orders GROUP BY ALL
), g AS (
  SELECT vendedor, periodo, sum(subtotal) AS revenue FROM gold_fact GROUP BY ALL
)
SELECT o.vendedor, o.periodo, o.orders, o.cancelled, o.delivered, g.revenue
FROM o LEFT JOIN g ON o.vendedor IS NOT DISTINCT FROM g.vendedor AND o.periodo IS NOT DISTINCT FROM g.periodo
