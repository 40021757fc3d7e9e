-- Per adviser and month: orders opened, delivered and mean stay in days.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1), o AS (SELECT * FROM h WHERE sw = 46 AND coalesce(anulada, 0) <> 4)
SELECT id_usuario_vende, max(rtrim(usuario_vende)) AS asesor, CAST(date_trunc('month', fecha) AS DATE) AS mes,
       count(*) AS abiertas, count(fecha_cambio_status_final) AS entregadas,
       avg(date_diff('day', CAST(fecha AS DATE), CAST(fecha_cambio_status_final AS DATE))) AS dias_promedio
FROM o GROUP BY id_usuario_vende, mes
