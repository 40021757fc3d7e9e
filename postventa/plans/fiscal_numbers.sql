-- Printed fiscal number of every valid invoice and credit note.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1), v AS (SELECT * FROM h WHERE sw IN (1, -1) AND coalesce(anulada, 0) <> 4 AND es_remision IS NULL AND es_traslado IS NULL)
SELECT v.id, substr(coalesce(b.ecu_establecimiento, ''), 1, 4) || substr(coalesce(v.ecu_emision, ''), 1, 4)
       || right('000000000' || CAST(v.numero_cotizacion AS VARCHAR), 9) AS factura
FROM v LEFT JOIN branches b ON b.id = v.id_cot_bodega
