-- uses: bronze_orders, bronze_lines
WITH cells AS (
  SELECT 'bronze_compras' AS tabla, unnest([{'columna': 'venta_id', 'v': venta_id},
         {'columna': 'factura', 'v': factura},
         {'columna': 'fecha_orden', 'v': fecha_orden},
         {'columna': 'fecha_entrega', 'v': fecha_entrega},
         {'columna': 'fecha_envio', 'v': fecha_envio},
         {'columna': 'estado', 'v': estado},
         {'columna': 'cliente_code', 'v': cliente_code},
         {'columna': 'tipo_cliente', 'v': tipo_cliente},
         {'columna': 'nombres', 'v': nombres},
         {'columna': 'apellidos', 'v': apellidos},
         {'columna': 'vendedor', 'v': vendedor},
         {'columna': 'departamento', 'v': departamento},
         {'columna': 'metodo_pago', 'v': metodo_pago},
         {'columna': 'subtotal', 'v': subtotal},
         {'columna': 'tipo_compra', 'v': tipo_compra}], recursive := true)
  FROM bronze_orders
  UNION ALL
  SELECT 'bronze_detalles', unnest([{'columna': 'detalle_id', 'v': detalle_id},
         {'columna': 'factura', 'v': factura},
         {'columna': 'num_tracking', 'v': num_tracking},
         {'columna': 'categoria', 'v': categoria},
         {'columna': 'subcategoria', 'v': subcategoria},
         {'columna': 'producto', 'v': producto},
         {'columna': 'unidades', 'v': unidades},
         {'columna': 'precio_unitario', 'v': precio_unitario},
         {'columna': 'oferta_id', 'v': oferta_id},
         {'columna': 'nombre_archivo', 'v': nombre_archivo}], recursive := true)
  FROM bronze_lines
)
SELECT tabla, columna, count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_null,
       count(*) FILTER (WHERE v IS NOT NULL AND regexp_full_match(v, '[ \t]*')) AS n_blank
FROM cells
GROUP BY tabla, columna
