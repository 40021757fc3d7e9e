-- Parts matrix (all three zones) with the amount as display text.
WITH m AS (
  SELECT CAST(GROUPING(linea_negocio, original_alt, marca, canal) AS INTEGER) AS grouping_id,
         linea_negocio, original_alt, marca, canal, SUM(neto) AS neto
  FROM parts_feed
  WHERE upper(rtrim(zona)) IN ('ZONA 1', 'ZONA 2', 'ZONA 3')
  GROUP BY GROUPING SETS ((linea_negocio, original_alt, marca, canal), (linea_negocio, original_alt, marca),
                          (linea_negocio, original_alt, canal), (linea_negocio, original_alt),
                          (linea_negocio, canal), (linea_negocio), (canal), ())
)
SELECT grouping_id, linea_negocio, original_alt, marca, canal,
       CASE WHEN neto IS NULL THEN NULL
            ELSE (CASE WHEN ROUND(neto, 2) < 0 THEN '-' ELSE '' END)
                 || format('{:,}', CAST(TRUNC(ABS(ROUND(neto, 2))) AS HUGEINT))
                 || '.' || lpad(CAST(CAST(ROUND(ABS(ROUND(neto, 2)) * 100) % 100 AS INTEGER) AS VARCHAR), 2, '0')
       END AS neto_texto
FROM m
