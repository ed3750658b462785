-- uses: silver_orders, silver_lines
SELECT o.periodo, o.factura, o.venta_id, o.fecha_orden, o.fecha_envio, o.estado, o.metodo_pago,
       o.grupo_dias_abierto, o.cliente_id, o.tipo_documento, o.num_documento, o.nombre_cliente,
       o.tipo_cliente, o.vendedor, o.departamento, l.detalle_id, l.tienda, l.categoria,
       l.subcategoria, l.producto, l.unidades, l.subtotal, TIMESTAMP '2025-06-17 00:00:00' AS fecha_carga
FROM silver_orders o JOIN silver_lines l ON o.factura = l.factura
