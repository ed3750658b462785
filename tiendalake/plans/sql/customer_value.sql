-- uses: gold_fact
SELECT cliente_id, count(DISTINCT factura) AS invoices, count(*) AS lines, sum(subtotal) AS revenue,
       min(fecha_orden) AS first_order, max(fecha_orden) AS last_order
FROM gold_fact WHERE cliente_id IS NOT NULL GROUP BY cliente_id
