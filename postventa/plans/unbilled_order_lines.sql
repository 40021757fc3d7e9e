-- Lines of work orders and sub-orders that no line bills.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1), l AS (SELECT DISTINCT ON (id) * FROM doc_lines)
SELECT l.id, l.id_cot_cotizacion, l.facturar_a
FROM l JOIN h ON h.id = l.id_cot_cotizacion AND h.sw IN (2, 46)
WHERE NOT EXISTS (SELECT 1 FROM l b WHERE b.id_componenteprincipalest = l.id)
