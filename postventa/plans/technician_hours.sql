-- Labour hours billed per technician and month, net of credit notes.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1), l AS (SELECT DISTINCT ON (id) * FROM doc_lines), v AS (SELECT * FROM h WHERE sw IN (1, -1) AND coalesce(anulada, 0) <> 4 AND es_remision IS NULL AND es_traslado IS NULL)
SELECT l.id_operario, CAST(date_trunc('month', l.fecha_tran) AS DATE) AS mes,
       CAST(sum(abs(coalesce(l.tiempo, 0)) * v.sw) AS DECIMAL(20,2)) AS horas, count(*) AS lineas
FROM l JOIN v ON v.id = l.id_cot_cotizacion
WHERE l.tipo_operacion = 'MANO DE OBRA' AND l.id_operario IS NOT NULL
GROUP BY 1, 2
