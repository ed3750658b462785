-- uses: gold_fact
SELECT periodo, tienda, count(*) AS lines, sum(subtotal) AS revenue
FROM gold_fact GROUP BY ALL
