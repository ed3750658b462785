-- uses: bronze_orders
SELECT venta_id, factura, fecha_orden, fecha_entrega, fecha_envio, estado, cliente_code,
       tipo_cliente, nombres, apellidos, vendedor, departamento, metodo_pago, subtotal, tipo_compra
FROM bronze_orders
ORDER BY factura COLLATE "C" ASC NULLS LAST, venta_id COLLATE "C" ASC NULLS LAST,
         fecha_orden COLLATE "C" NULLS LAST, fecha_entrega COLLATE "C" NULLS LAST,
         fecha_envio COLLATE "C" NULLS LAST, estado COLLATE "C" NULLS LAST,
         cliente_code COLLATE "C" NULLS LAST, tipo_cliente COLLATE "C" NULLS LAST,
         nombres COLLATE "C" NULLS LAST, apellidos COLLATE "C" NULLS LAST,
         vendedor COLLATE "C" NULLS LAST, departamento COLLATE "C" NULLS LAST,
         metodo_pago COLLATE "C" NULLS LAST, subtotal COLLATE "C" NULLS LAST,
         tipo_compra COLLATE "C" NULLS LAST
LIMIT 10
