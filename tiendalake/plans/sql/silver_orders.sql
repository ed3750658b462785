-- uses: order_enriched
SELECT strftime(fecha_orden_d, '%Y%m') AS periodo,
       CASE WHEN regexp_full_match(venta_id, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(trim(venta_id) AS INTEGER) END AS venta_id,
       upper(trim(factura)) AS factura, tipo_compra,
       fecha_orden_d AS fecha_orden, fecha_entrega_d AS fecha_entrega, fecha_envio_d AS fecha_envio,
       estado_label AS estado, cliente_id, tipo_documento, num_documento, nombre_cliente,
       upper(trim(tipo_cliente)) AS tipo_cliente, trim(vendedor) AS vendedor,
       trim(departamento) AS departamento, trim(metodo_pago) AS metodo_pago, dias_abierto,
       CASE WHEN dias_abierto IS NULL THEN NULL WHEN dias_abierto <= 3 THEN '0-3 dias'
            WHEN dias_abierto <= 7 THEN '4-7 dias' ELSE 'más de 8 dias' END AS grupo_dias_abierto,
       DATE '2025-06-16' AS fecha_carga
FROM order_enriched
