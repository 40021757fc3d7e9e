-- Vehicles of each first quarter that visit the workshop in that and later quarters.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1),
v AS (SELECT coalesce('vin ' || upper(trim(x.vin)), 'id ' || h.id_cot_item_lote) AS auto, CAST(date_trunc('quarter', h.fecha) AS DATE) AS q
      FROM h LEFT JOIN vehicles x ON x.id = h.id_cot_item_lote
      WHERE h.sw = 46 AND coalesce(h.anulada, 0) <> 4 AND h.id_cot_item_lote IS NOT NULL),
f AS (SELECT auto, min(q) AS cohorte FROM v GROUP BY 1),
k AS (SELECT cohorte, count(*) AS todos FROM f GROUP BY 1),
g AS (SELECT cohorte, todos, unnest(generate_series(cohorte, (SELECT max(q) FROM v), INTERVAL 3 MONTH)) AS q FROM k)
SELECT g.cohorte, CAST(date_diff('quarter', g.cohorte, CAST(g.q AS DATE)) AS INTEGER) AS trimestre,
       count(DISTINCT v.auto) AS vehiculos, count(DISTINCT v.auto) / CAST(todos AS DOUBLE) AS tasa
FROM g LEFT JOIN (SELECT auto, cohorte, q FROM v JOIN f USING (auto)) v ON v.cohorte = g.cohorte AND v.q = g.q
GROUP BY g.cohorte, g.q, todos
