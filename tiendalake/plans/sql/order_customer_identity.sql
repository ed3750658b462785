-- uses: order_enriched
SELECT factura, cliente_code, cliente_id, num_documento, tipo_documento, nombre_cliente
FROM order_enriched
