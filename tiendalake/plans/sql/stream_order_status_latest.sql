-- uses: bronze_orders_landed
WITH keyed AS (
  SELECT upper(trim(factura)) AS factura_norm, tipo_compra, landed_at,
         CASE WHEN regexp_full_match(estado, ' *[+-]?[0-9]+ *') THEN
              CASE TRY_CAST(trim(estado) AS INTEGER) WHEN 1 THEN 'Creado' WHEN 2 THEN 'En Curso'
                   WHEN 3 THEN 'Programado' WHEN 4 THEN 'Cancelado' WHEN 5 THEN 'Entregado'
                   ELSE 'No Definido' END
              ELSE 'No Definido' END AS estado
  FROM bronze_orders_landed WHERE factura IS NOT NULL
)
SELECT factura_norm, tipo_compra, arg_max(estado, (landed_at, estado)) AS estado, max(landed_at) AS landed_at,
       count(*) AS versions
FROM keyed GROUP BY factura_norm, tipo_compra
