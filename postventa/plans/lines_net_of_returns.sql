-- Lines with quantity left after their returns.
WITH l AS (SELECT DISTINCT ON (id) * FROM doc_lines), r AS (
  SELECT l.id, l.cantidad,
         CAST(coalesce((SELECT sum(abs(d.cantidad)) FROM l d WHERE d.id_cot_cotizacion_item_dev = l.id), 0)
              AS DECIMAL(20,2)) AS devuelta
  FROM l)
SELECT id, cantidad, devuelta, CAST(cantidad - devuelta AS DECIMAL(21,2)) AS restante FROM r WHERE cantidad - devuelta > 0
