-- Hours and days between work-order milestones; open orders run to 2024-01-01.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1)
SELECT o.id AS id_orden,
       coalesce(date_diff('hour', o.fecha, o.fecha_envio_ase), 0) AS h_cotizacion,
       coalesce(date_diff('hour', o.fecha_envio_ase, o.fecha_cartera), 0) AS h_autorizacion,
       date_diff('hour', o.fecha_estimada, o.fecha_cambio_status_final) AS h_entrega,
       date_diff('hour', o.fecha, coalesce(o.fecha_cambio_status_final, TIMESTAMP '2024-01-01 00:00:00')) AS h_permanencia,
       CAST(date_diff('day', CAST(o.fecha AS DATE),
            CAST(coalesce(o.fecha_cambio_status_final, TIMESTAMP '2024-01-01 00:00:00') AS DATE)) AS INTEGER) AS d_permanencia,
       CAST(date_diff('day', CAST(o.fecha_estimada AS DATE),
            CAST((SELECT min(f.fecha) FROM h f WHERE f.sw = 1 AND f.id_cot_cotizacion_sig = o.id) AS DATE)) AS INTEGER)
         AS d_retraso
FROM h o WHERE o.sw = 46
