-- uses: silver_orders, silver_lines_landed
WITH j AS (
  SELECT l.tienda, o.periodo, CAST(l.landed_at AS DATE) AS landed,
         last_day(strptime(o.periodo || '01', '%Y%m%d')::DATE) AS month_end
  FROM silver_orders o JOIN silver_lines_landed l ON o.factura = l.factura
  WHERE o.periodo IS NOT NULL
)
SELECT tienda, periodo, count(*) AS lines, count(*) FILTER (WHERE landed > month_end) AS late_lines,
       CAST(max(CASE WHEN landed > month_end THEN landed - month_end END) AS INTEGER) AS max_days_late,
       count(*) FILTER (WHERE landed > month_end) / count(*) AS late_share
FROM j GROUP BY tienda, periodo
