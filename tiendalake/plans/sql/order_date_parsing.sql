-- uses: order_parsed
SELECT factura, venta_id, fecha_orden_d AS fecha_orden, fecha_entrega_d AS fecha_entrega,
       fecha_envio_d AS fecha_envio, estado_code,
       CAST((fecha_orden IS NOT NULL AND fecha_orden_d IS NULL)::INT
          + (fecha_entrega IS NOT NULL AND fecha_entrega_d IS NULL)::INT
          + (fecha_envio IS NOT NULL AND fecha_envio_d IS NULL)::INT AS INTEGER) AS bad_dates
FROM order_parsed
