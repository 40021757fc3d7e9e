-- Open credits and invoices of each payer as stretches of running totals, and their overlaps.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1), d AS (
  SELECT id_cot_cliente AS id_cliente, id, sw, fecha, abs(total_total - coalesce(valor_aplicado, 0)) AS importe FROM h
  WHERE (sw = 1 AND total_total - coalesce(valor_aplicado, 0) > 0 OR sw = -1 AND total_total - coalesce(valor_aplicado, 0) <> 0)
    AND coalesce(anulada, 0) <> 4 AND es_remision IS NULL AND es_traslado IS NULL),
r AS (SELECT *, sum(importe) OVER (PARTITION BY id_cliente, sw ORDER BY fecha, id ROWS UNBOUNDED PRECEDING) AS hasta FROM d)
SELECT n.id_cliente, n.id AS id_nota, f.id AS id_factura,
       CAST(least(n.hasta, f.hasta) - greatest(n.hasta - n.importe, f.hasta - f.importe) AS DECIMAL(17,4)) AS aplicado
FROM r n JOIN r f ON n.id_cliente = f.id_cliente AND n.sw = -1 AND f.sw = 1
WHERE least(n.hasta, f.hasta) > greatest(n.hasta - n.importe, f.hasta - f.importe)
