-- uses: silver_orders
SELECT departamento, periodo, count(*) AS orders,
       avg(fecha_envio - fecha_orden) AS avg_ship_days,
       CAST(max(fecha_envio - fecha_orden) AS INTEGER) AS max_ship_days,
       avg(fecha_entrega - fecha_orden) AS avg_delivery_days,
       count(*) FILTER (WHERE fecha_envio < fecha_orden) AS negative_ship
FROM silver_orders
WHERE estado = 'Entregado' AND fecha_orden IS NOT NULL AND fecha_envio IS NOT NULL
GROUP BY ALL
