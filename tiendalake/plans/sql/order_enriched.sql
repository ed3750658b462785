-- uses: order_parsed
SELECT *,
       CASE WHEN length(num_documento) = 8 THEN 'DNI'
            WHEN length(num_documento) = 11 AND starts_with(num_documento, '10') THEN 'RUC10'
            WHEN length(num_documento) = 11 AND starts_with(num_documento, '20') THEN 'RUC20'
            ELSE 'NULL' END AS tipo_documento,
       nombres_t || ' ' || apellidos_t AS nombre_cliente,
       CASE estado_code WHEN 1 THEN 'Creado' WHEN 2 THEN 'En Curso' WHEN 3 THEN 'Programado'
            WHEN 4 THEN 'Cancelado' WHEN 5 THEN 'Entregado' ELSE 'No Definido' END AS estado_label,
       CASE WHEN estado_code IN (1, 3)
            THEN CAST(DATE '2025-06-16' - fecha_orden_d AS INTEGER) END AS dias_abierto
FROM order_parsed
