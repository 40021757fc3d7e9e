-- Vehicles present at every arrival and midnight, counted one by one, up to 2024-01-01.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1), s AS (
  SELECT id_cot_bodega, CASE WHEN id_cot_item_lote IS NULL THEN 'o' || id ELSE 'v' || id_cot_item_lote END AS v, fecha AS desde,
         least(coalesce(fecha_cambio_status_final, TIMESTAMP '2024-01-01'), TIMESTAMP '2024-01-01') AS hasta
  FROM h WHERE sw = 46 AND coalesce(anulada, 0) <> 4 AND fecha < TIMESTAMP '2024-01-01'),
e AS (SELECT * FROM s WHERE hasta > desde),
days AS (SELECT id_cot_bodega, CAST(unnest(generate_series(CAST(min(desde) AS DATE), DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS dia FROM e GROUP BY 1),
m AS (SELECT id_cot_bodega, CAST(dia AS TIMESTAMP) AS t FROM days UNION SELECT id_cot_bodega, desde FROM e),
n AS (SELECT m.id_cot_bodega, m.t, count(DISTINCT e.v) AS k FROM m LEFT JOIN e
      ON e.id_cot_bodega = m.id_cot_bodega AND e.desde <= m.t AND e.hasta > m.t GROUP BY 1, 2),
c AS (SELECT d.id_cot_bodega, d.dia, count(DISTINCT e.v) AS k FROM days d LEFT JOIN e
      ON e.id_cot_bodega = d.id_cot_bodega AND e.desde < d.dia + INTERVAL 1 DAY AND e.hasta >= d.dia + INTERVAL 1 DAY GROUP BY 1, 2)
SELECT n.id_cot_bodega, c.dia, max(n.k) AS maximo, any_value(c.k) AS al_cierre
FROM n JOIN c ON c.id_cot_bodega = n.id_cot_bodega AND c.dia = CAST(n.t AS DATE) GROUP BY 1, 2
