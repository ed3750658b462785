-- landing: a=2025-04-30, b=2025-06-16
-- uses: silver_orders@a, silver_orders@b, silver_lines_latest@a, silver_lines_latest@b
WITH lines_merged AS (
  SELECT * FROM silver_lines_latest@b
  UNION ALL
  SELECT * FROM silver_lines_latest@a s
  WHERE NOT EXISTS (SELECT 1 FROM silver_lines_latest@b b WHERE b.detalle_id = s.detalle_id)
), facts AS (
  SELECT o.periodo, o.factura, o.venta_id, o.fecha_orden, o.fecha_envio, o.estado, o.metodo_pago,
         o.grupo_dias_abierto, o.cliente_id, o.tipo_documento, o.num_documento, o.nombre_cliente,
         o.tipo_cliente, o.vendedor, o.departamento, l.detalle_id, l.tienda, l.categoria,
         l.subcategoria, l.producto, l.unidades, l.subtotal, TIMESTAMP '2025-06-17 00:00:00' AS fecha_carga,
         'a' AS side
  FROM silver_orders@a o JOIN silver_lines_latest@a l ON o.factura = l.factura
  WHERE o.periodo < '202504'
  UNION ALL
  SELECT o.periodo, o.factura, o.venta_id, o.fecha_orden, o.fecha_envio, o.estado, o.metodo_pago,
         o.grupo_dias_abierto, o.cliente_id, o.tipo_documento, o.num_documento, o.nombre_cliente,
         o.tipo_cliente, o.vendedor, o.departamento, l.detalle_id, l.tienda, l.categoria,
         l.subcategoria, l.producto, l.unidades, l.subtotal, TIMESTAMP '2025-06-17 00:00:00', 'b'
  FROM silver_orders@b o JOIN lines_merged l ON o.factura = l.factura
  WHERE o.periodo >= '202504'
)
SELECT * EXCLUDE (side) FROM facts
