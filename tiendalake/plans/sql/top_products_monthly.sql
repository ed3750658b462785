-- uses: gold_fact
WITH a AS (
  SELECT periodo, producto, sum(coalesce(subtotal, 0)) AS revenue, count(*) AS lines
  FROM gold_fact WHERE periodo IS NOT NULL AND producto IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY periodo ORDER BY revenue DESC, producto COLLATE "C" ASC) AS rank
  FROM a
)
SELECT periodo, CAST(rank AS INTEGER) AS rank, producto, revenue, lines FROM r WHERE rank <= 10
