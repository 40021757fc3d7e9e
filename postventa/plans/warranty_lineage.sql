-- Warranty and consolidated invoice lines traced to the order lines they bill.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1), l AS (SELECT DISTINCT ON (id) * FROM doc_lines), i AS (
  SELECT h.id, h.id_cot_cotizacion_sig FROM h WHERE h.id IN (SELECT id_factura FROM warranty_invoices WHERE id_factura IS NOT NULL)
)
SELECT i.id AS id_factura, fl.id AS id_linea_factura, o.id AS id_linea_orden,
       CASE WHEN hh.idv IS NOT NULL THEN hh.idv
            WHEN hh.id_cot_cotizacion_sig IS NOT NULL THEN (SELECT p.id FROM h p WHERE p.id = hh.id_cot_cotizacion_sig)
            ELSE hh.id END AS orden_original,
       i.id_cot_cotizacion_sig AS orden_final
FROM i JOIN l fl ON fl.id_cot_cotizacion = i.id
JOIN l o ON o.id = fl.id_componenteprincipalest
JOIN h hh ON hh.id = o.id_cot_cotizacion
WHERE (i.id_cot_cotizacion_sig = hh.id OR i.id_cot_cotizacion_sig = hh.id_cot_cotizacion_sig
       OR i.id_cot_cotizacion_sig = o.id_prd_orden_estruc OR i.id_cot_cotizacion_sig = o.id_prd_orden_estructurapt)
  AND hh.sw <> 1
  AND (o.id_cot_tipo_tran IS NULL OR o.id_cot_tipo_tran NOT IN (2, -1, 46, 47))
  AND o.tipo_operacion IS NOT NULL
  AND o.cantidad > coalesce((SELECT sum(abs(r.cantidad)) FROM l r WHERE r.id_cot_cotizacion_item_dev = o.id), 0)
