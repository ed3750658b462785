-- uses: bronze_orders_landed
SELECT venta_id, factura, fecha_orden, fecha_entrega, fecha_envio, estado, cliente_code,
       tipo_cliente, nombres, apellidos, vendedor, departamento, metodo_pago, subtotal,
       tipo_compra, TIMESTAMP '2025-06-17 00:00:00' AS fecha_carga
FROM bronze_orders_landed
