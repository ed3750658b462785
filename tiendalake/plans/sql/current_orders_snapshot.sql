-- uses: bronze_orders_landed
WITH keyed AS (
  SELECT upper(trim(factura)) AS factura_norm, * FROM bronze_orders_landed WHERE factura IS NOT NULL
), ranked AS (
  SELECT *, count(*) OVER k AS versions,
         row_number() OVER (k ORDER BY landed_at DESC, venta_id DESC NULLS LAST, factura DESC NULLS LAST,
                            fecha_orden DESC NULLS LAST, fecha_entrega DESC NULLS LAST,
                            fecha_envio DESC NULLS LAST, estado DESC NULLS LAST,
                            cliente_code DESC NULLS LAST, tipo_cliente DESC NULLS LAST,
                            nombres DESC NULLS LAST, apellidos DESC NULLS LAST, vendedor DESC NULLS LAST,
                            departamento DESC NULLS LAST, metodo_pago DESC NULLS LAST,
                            subtotal DESC NULLS LAST) AS pick
  FROM keyed
  WINDOW k AS (PARTITION BY factura_norm, tipo_compra)
)
SELECT factura_norm, venta_id, factura, fecha_orden, fecha_entrega, fecha_envio, estado,
       cliente_code, tipo_cliente, nombres, apellidos, vendedor, departamento, metodo_pago, subtotal,
       tipo_compra, landed_at, versions
FROM ranked
WHERE pick = 1
