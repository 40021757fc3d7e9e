-- Root and hop count of every header's upward link chain; null for chains that reach a cycle.
WITH RECURSIVE h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1),
walk(start, cur, hops) AS (
  SELECT id, id, 0 FROM h
  UNION ALL
  SELECT w.start, n.id, w.hops + 1
  FROM walk w JOIN h c ON c.id = w.cur JOIN h n ON n.id = c.id_cot_cotizacion_sig
  WHERE w.hops < 200
), last AS (SELECT start, max(hops) AS hops FROM walk GROUP BY start)
SELECT l.start AS id, CASE WHEN l.hops < 200 THEN w.cur END AS raiz,
       CASE WHEN l.hops < 200 THEN CAST(l.hops AS INTEGER) END AS saltos
FROM last l JOIN walk w ON w.start = l.start AND w.hops = l.hops
