-- uses: gold_fact
WITH a AS (
  SELECT periodo, categoria, subcategoria, CAST(sum(unidades) AS BIGINT) AS units, sum(subtotal) AS revenue
  FROM gold_fact GROUP BY ALL
)
SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY periodo, categoria) IS NULL
                 OR sum(revenue) OVER (PARTITION BY periodo, categoria) = 0 THEN NULL
               ELSE revenue / sum(revenue) OVER (PARTITION BY periodo, categoria) END AS share
FROM a
