-- Per branch: work orders with missing or out-of-order milestone dates.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1)
SELECT id_cot_bodega, count(*) AS ordenes, count(*) FILTER (WHERE fecha_estimada IS NULL) AS sin_promesa,
       count(*) FILTER (WHERE fecha_envio_ase < fecha) AS cotizacion_antes,
       count(*) FILTER (WHERE fecha_cambio_status_final < fecha) AS entrega_antes,
       count(*) FILTER (WHERE fecha_cartera IS NOT NULL AND id_cot_cliente2 IS NULL) AS autorizacion_sin_aseguradora,
       count(*) FILTER (WHERE fecha_creacion > fecha) AS apertura_despues
FROM h WHERE sw = 46 GROUP BY id_cot_bodega
