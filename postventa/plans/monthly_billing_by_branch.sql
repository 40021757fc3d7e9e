-- Net billed work and supplies per branch and month.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1), l AS (SELECT DISTINCT ON (id) * FROM doc_lines), v AS (SELECT * FROM h WHERE sw IN (1, -1) AND coalesce(anulada, 0) <> 4 AND es_remision IS NULL AND es_traslado IS NULL), x AS (
  SELECT v.id_cot_bodega, CAST(date_trunc('month', v.fecha) AS DATE) AS mes, l.facturar_a,
         abs(l.precio_cotizado) * abs(l.cantidad_und) * v.sw AS amt
  FROM l JOIN v ON v.id = l.id_cot_cotizacion)
SELECT x.id_cot_bodega, any_value(b.descripcion) AS bodega, x.mes,
       CAST(coalesce(sum(amt) FILTER (WHERE facturar_a <> 'S'), 0) AS DECIMAL(38,6)) AS trabajo,
       CAST(coalesce(sum(amt) FILTER (WHERE facturar_a = 'S'), 0) AS DECIMAL(38,6)) AS insumos,
       count(*) AS lineas
FROM x LEFT JOIN branches b ON b.id = x.id_cot_bodega GROUP BY x.id_cot_bodega, x.mes
