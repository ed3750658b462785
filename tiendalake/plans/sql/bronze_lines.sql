SELECT Detalle_ID AS detalle_id, Factura AS factura, Num_Tracking AS num_tracking,
       Categoria AS categoria, Subcategoria AS subcategoria, Producto AS producto,
       Unidades AS unidades, Precio_Unitario AS precio_unitario, Oferta_ID AS oferta_id,
       string_split(file_path, '/')[-1] AS nombre_archivo,
       TIMESTAMP '2025-06-17 00:00:00' AS fecha_carga
FROM order_lines
