-- Per valid invoice: credited amount by valid credit notes, net and status.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1), ok AS (SELECT * FROM h WHERE coalesce(anulada, 0) <> 4 AND es_remision IS NULL AND es_traslado IS NULL)
SELECT i.id, i.total_total AS facturado,
       (SELECT count(*) FROM ok c WHERE c.sw = -1 AND c.id_factura_origen = i.id) AS notas,
       CAST(coalesce((SELECT sum(abs(c.total_total)) FROM ok c WHERE c.sw = -1 AND c.id_factura_origen = i.id), 0)
            AS DECIMAL(26,4)) AS acreditado,
       CAST(i.total_total - coalesce((SELECT sum(abs(c.total_total)) FROM ok c
            WHERE c.sw = -1 AND c.id_factura_origen = i.id), 0) AS DECIMAL(27,4)) AS neto,
       CASE WHEN (SELECT count(*) FROM ok c WHERE c.sw = -1 AND c.id_factura_origen = i.id) = 0 THEN 'SIN_NC'
            WHEN i.total_total IS NOT NULL AND coalesce((SELECT sum(abs(c.total_total)) FROM ok c
                 WHERE c.sw = -1 AND c.id_factura_origen = i.id), 0) >= i.total_total THEN 'TOTAL'
            ELSE 'PARCIAL' END AS estado
FROM ok i WHERE i.sw = 1
