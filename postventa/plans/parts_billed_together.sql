-- Sets of parts that at least two work orders were billed for, by listing every set of every order.
WITH RECURSIVE h AS (
  SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1),
parts AS (
  SELECT DISTINCT h.id_cot_cotizacion_sig AS pedido, l.id_cot_item AS parte
  FROM h JOIN doc_lines l ON l.id_cot_cotizacion = h.id
  WHERE h.sw = 1 AND coalesce(h.anulada, 0) <> 4 AND h.es_remision IS NULL AND h.es_traslado IS NULL
    AND l.tipo_operacion = 'REPUESTOS' AND h.id_cot_cotizacion_sig IS NOT NULL AND l.id_cot_item IS NOT NULL),
sets AS (
  SELECT pedido, [parte] AS partes, parte AS ultima FROM parts
  UNION ALL
  SELECT s.pedido, list_append(s.partes, p.parte), p.parte FROM sets s JOIN parts p ON p.pedido = s.pedido AND p.parte > s.ultima)
SELECT partes, count(*) AS pedidos, count(*) / (SELECT count(DISTINCT pedido) FROM parts) AS soporte
FROM sets WHERE len(partes) >= 2 GROUP BY partes HAVING count(*) >= 2
