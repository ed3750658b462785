-- uses: silver_lines_landed
-- One row per line id: the version landed last; ties go to the greatest
-- remaining values, column by column.
SELECT detalle_id, factura, tienda, oferta_id, categoria, subcategoria, producto, unidades, subtotal, fecha_carga
FROM (
  SELECT *, row_number() OVER (PARTITION BY detalle_id ORDER BY landed_at DESC, factura DESC NULLS LAST,
           tienda DESC NULLS LAST, oferta_id DESC NULLS LAST, categoria DESC NULLS LAST,
           subcategoria DESC NULLS LAST, producto DESC NULLS LAST, unidades DESC NULLS LAST,
           subtotal DESC NULLS LAST) AS pick
  FROM silver_lines_landed WHERE detalle_id IS NOT NULL
)
WHERE pick = 1
