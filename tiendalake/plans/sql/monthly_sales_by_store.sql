-- uses: gold_fact
SELECT periodo, tienda, count(*) AS lines, count(DISTINCT factura) AS invoices,
       CAST(sum(unidades) AS BIGINT) AS units, sum(subtotal) AS revenue
FROM gold_fact GROUP BY ALL
