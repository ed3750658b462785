-- Both order channels with bronze names and landed_at (UTC, naive).
SELECT VentaID AS venta_id, Factura AS factura, Fecha_Orden AS fecha_orden,
       Fecha_Entrega AS fecha_entrega, Fecha_Envio AS fecha_envio, Estado AS estado,
       Cliente_Code AS cliente_code, Tipo_Cliente AS tipo_cliente, Nombres AS nombres,
       Apellidos AS apellidos, Vendedor AS vendedor, Departamento AS departamento,
       Metodo_Pago AS metodo_pago, Subtotal AS subtotal, 'Presencial' AS tipo_compra,
       timezone('UTC', landed_at) AS landed_at
FROM store_orders
UNION ALL
SELECT json_extract_string(record, '$.VentaID'), json_extract_string(record, '$.Factura'),
       json_extract_string(record, '$.FechaOrden'), json_extract_string(record, '$.FechaEntrega'),
       json_extract_string(record, '$.FechaEnvio'), json_extract_string(record, '$.Estado'),
       json_extract_string(record, '$.ClienteCode'), json_extract_string(record, '$.TipoCliente'),
       json_extract_string(record, '$.Nombres'), json_extract_string(record, '$.Apellidos'),
       json_extract_string(record, '$.Vendedor'), json_extract_string(record, '$.Departamento'),
       json_extract_string(record, '$.MetodoPago'), CAST(NULL AS VARCHAR), 'Online',
       timezone('UTC', landed_at)
FROM (SELECT * FROM online_orders
      WHERE CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END)
