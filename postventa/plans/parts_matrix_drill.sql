-- Parts matrix (all three zones) down to depth 2, no parent chosen.
WITH m AS (
  SELECT CAST(GROUPING(linea_negocio, original_alt, marca, canal) AS INTEGER) AS grouping_id,
         linea_negocio, original_alt, marca, canal,
         CAST(SUM(neto) AS DECIMAL(26,4)) AS neto
  FROM parts_feed
  WHERE upper(rtrim(zona)) IN ('ZONA 1', 'ZONA 2', 'ZONA 3')
  GROUP BY GROUPING SETS ((linea_negocio, original_alt, marca, canal), (linea_negocio, original_alt, marca),
                          (linea_negocio, original_alt, canal), (linea_negocio, original_alt),
                          (linea_negocio, canal), (linea_negocio), (canal), ())
)
SELECT grouping_id,
       CAST((CASE WHEN grouping_id & 8 = 0 THEN 1 ELSE 0 END) + (CASE WHEN grouping_id & 4 = 0 THEN 1 ELSE 0 END)
            + (CASE WHEN grouping_id & 2 = 0 THEN 1 ELSE 0 END) AS INTEGER) AS profundidad,
       linea_negocio, original_alt, marca, canal, neto
FROM m
WHERE (CASE WHEN grouping_id & 8 = 0 THEN 1 ELSE 0 END) + (CASE WHEN grouping_id & 4 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN grouping_id & 2 = 0 THEN 1 ELSE 0 END) <= 2
