-- The latest header version up to each line's time, else the earliest one.
WITH v AS (SELECT DISTINCT id, fecha_modificacion, anulada, id_cot_bodega, total_total, fecha_cambio_status_final FROM doc_headers),
l AS (SELECT DISTINCT id, id_cot_cotizacion, fecha_tran FROM doc_lines)
SELECT l.id, l.id_cot_cotizacion, l.fecha_tran, v.fecha_modificacion AS version, v.fecha_modificacion > l.fecha_tran AS anticipada,
       v.anulada, v.id_cot_bodega, v.total_total, v.fecha_cambio_status_final
FROM l LEFT JOIN v ON v.id = l.id_cot_cotizacion
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY v.fecha_modificacion > l.fecha_tran,
  CASE WHEN v.fecha_modificacion > l.fecha_tran THEN v.fecha_modificacion END, v.fecha_modificacion DESC) = 1
