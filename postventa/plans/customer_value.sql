-- Per paying party: invoices, credit notes, net billed total, first and last date.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1), v AS (SELECT * FROM h WHERE sw IN (1, -1) AND coalesce(anulada, 0) <> 4 AND es_remision IS NULL AND es_traslado IS NULL)
SELECT v.id_cot_cliente AS id_cliente, any_value(p.razon_social) AS razon_social,
       count(*) FILTER (WHERE v.sw = 1) AS facturas, count(*) FILTER (WHERE v.sw = -1) AS notas,
       CAST(sum(v.sw * abs(v.total_total)) AS DECIMAL(27,4)) AS neto, min(v.fecha) AS primera, max(v.fecha) AS ultima
FROM v LEFT JOIN parties p ON p.id = v.id_cot_cliente
GROUP BY v.id_cot_cliente
