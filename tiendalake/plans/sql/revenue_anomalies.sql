-- uses: store_rolling_revenue
WITH d AS (SELECT tienda, dia, revenue FROM store_rolling_revenue),
m AS (
  SELECT tienda, revenue AS median FROM (
    SELECT tienda, revenue, row_number() OVER (PARTITION BY tienda ORDER BY revenue) AS r,
           count(*) OVER (PARTITION BY tienda) AS n FROM d)
  WHERE r = CAST(ceil(n / 2.0) AS BIGINT)
), dev AS (
  SELECT d.*, m.median, abs(d.revenue - m.median) AS dv FROM d JOIN m USING (tienda)
), mad AS (
  SELECT tienda, dv AS mad FROM (
    SELECT tienda, dv, row_number() OVER (PARTITION BY tienda ORDER BY dv) AS r,
           count(*) OVER (PARTITION BY tienda) AS n FROM dev)
  WHERE r = CAST(ceil(n / 2.0) AS BIGINT)
)
SELECT tienda, dia, revenue, median, mad
FROM dev JOIN mad USING (tienda)
WHERE mad > 0 AND dv > 5 * mad
