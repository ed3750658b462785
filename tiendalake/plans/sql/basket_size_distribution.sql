-- uses: gold_fact
SELECT n_lines, count(*) AS invoices
FROM (SELECT factura, count(*) AS n_lines FROM gold_fact WHERE factura IS NOT NULL GROUP BY factura)
GROUP BY n_lines
