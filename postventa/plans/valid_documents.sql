-- Valid invoices and credit notes, current version of each header.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1), v AS (SELECT * FROM h WHERE sw IN (1, -1) AND coalesce(anulada, 0) <> 4 AND es_remision IS NULL AND es_traslado IS NULL)
SELECT id, sw, id_cot_bodega, fecha FROM v
