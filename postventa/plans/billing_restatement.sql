-- Billing per branch and month as known at the month's close and as it stands now.
-- The state at a close is looked up month by month: the newest version by then.
WITH v AS (SELECT DISTINCT ON (id, fecha_modificacion) *, CAST(date_trunc('month', fecha) AS DATE) AS mes FROM doc_headers),
m AS (SELECT DISTINCT mes, mes + INTERVAL 1 MONTH AS cierre FROM v),
c AS (
  SELECT id, id_cot_bodega, mes, sw * abs(coalesce(total_total, 0)) AS importe
  FROM (SELECT v.*, m.mes AS mes_cierre FROM m JOIN v ON v.fecha_modificacion <= m.cierre
        QUALIFY row_number() OVER (PARTITION BY m.mes, v.id ORDER BY v.fecha_modificacion DESC) = 1)
  WHERE mes = mes_cierre AND sw IN (1, -1) AND coalesce(anulada, 0) <> 4 AND es_remision IS NULL AND es_traslado IS NULL),
a AS (
  SELECT id, id_cot_bodega, mes, sw * abs(coalesce(total_total, 0)) AS importe
  FROM (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1)
  WHERE sw IN (1, -1) AND coalesce(anulada, 0) <> 4 AND es_remision IS NULL AND es_traslado IS NULL)
SELECT id_cot_bodega, mes, CAST(coalesce(sum(c.importe), 0) AS DECIMAL(27,4)) AS neto_cierre,
       CAST(coalesce(sum(a.importe), 0) AS DECIMAL(27,4)) AS neto_actual,
       CAST(coalesce(sum(a.importe), 0) - coalesce(sum(c.importe), 0) AS DECIMAL(28,4)) AS ajuste,
       count(*) FILTER (WHERE c.importe IS NULL) AS agregados, count(*) FILTER (WHERE a.importe IS NULL) AS retirados
FROM a FULL JOIN c USING (id, id_cot_bodega, mes)
GROUP BY 1, 2
