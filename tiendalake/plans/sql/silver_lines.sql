-- uses: bronze_lines
SELECT CASE WHEN regexp_full_match(detalle_id, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(trim(detalle_id) AS INTEGER) END AS detalle_id,
       upper(trim(factura)) AS factura,
       split_part(nombre_archivo, '.', 1) AS tienda,
       CASE WHEN regexp_full_match(oferta_id, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(trim(oferta_id) AS INTEGER) END AS oferta_id,
       trim(categoria) AS categoria, trim(subcategoria) AS subcategoria, trim(producto) AS producto,
       CASE WHEN regexp_full_match(unidades, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(trim(unidades) AS INTEGER) END AS unidades,
       CAST(CASE WHEN regexp_full_match(unidades, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(trim(unidades) AS INTEGER) END AS DOUBLE)
         * CASE WHEN regexp_full_match(precio_unitario, ' *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *')
                THEN TRY_CAST(trim(precio_unitario) AS DOUBLE) END AS subtotal,
       TIMESTAMP '2025-06-17 00:00:00' AS fecha_carga
FROM bronze_lines
