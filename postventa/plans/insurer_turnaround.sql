-- Per insurer: orders, authorised orders, mean and greatest hours from quote to authorisation.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1), o AS (SELECT * FROM h WHERE sw = 46 AND id_cot_cliente2 IS NOT NULL)
SELECT o.id_cot_cliente2 AS id_aseguradora, any_value(p.razon_social) AS aseguradora, count(*) AS ordenes,
       count(*) FILTER (WHERE fecha_envio_ase IS NOT NULL AND fecha_cartera IS NOT NULL) AS autorizadas,
       avg(date_diff('hour', fecha_envio_ase, fecha_cartera)) AS horas_promedio,
       max(date_diff('hour', fecha_envio_ase, fecha_cartera)) AS horas_max
FROM o LEFT JOIN parties p ON p.id = o.id_cot_cliente2
GROUP BY o.id_cot_cliente2
