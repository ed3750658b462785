-- uses: bronze_lines
WITH rows AS (
  SELECT detalle_id, trim(producto) AS producto,
         CASE WHEN regexp_full_match(precio_unitario, ' *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *')
              THEN TRY_CAST(trim(precio_unitario) AS DOUBLE) END AS price
  FROM bronze_lines
), valid AS (
  SELECT * FROM rows WHERE producto IS NOT NULL AND price IS NOT NULL
), ranked AS (
  SELECT producto, price, row_number() OVER (PARTITION BY producto ORDER BY price) AS r,
         count(*) OVER (PARTITION BY producto) AS n
  FROM valid
), med AS (
  SELECT producto, price AS median FROM ranked WHERE r = CAST(ceil(n / 2.0) AS BIGINT)
)
SELECT v.detalle_id, v.producto, v.price, m.median
FROM valid v JOIN med m USING (producto)
WHERE v.price > 10 * m.median
