-- uses: order_enriched
SELECT factura, estado_label AS estado, dias_abierto,
       CASE WHEN dias_abierto IS NULL THEN NULL WHEN dias_abierto <= 3 THEN '0-3 dias'
            WHEN dias_abierto <= 7 THEN '4-7 dias' ELSE 'más de 8 dias' END AS grupo_dias_abierto
FROM order_enriched
