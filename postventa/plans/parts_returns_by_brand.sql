-- Sales, returns and return rate per normalised brand and channel, all zones.
WITH s AS (
  SELECT upper(trim(marca)) AS marca_norm, canal,
         COALESCE(SUM(neto) FILTER (WHERE neto > 0), 0) AS ventas,
         -COALESCE(SUM(neto) FILTER (WHERE neto < 0), 0) AS devoluciones
  FROM parts_feed WHERE neto IS NOT NULL
  GROUP BY 1, 2
)
SELECT marca_norm, canal, CAST(ventas AS DECIMAL(26,4)) AS ventas,
       CAST(devoluciones AS DECIMAL(26,4)) AS devoluciones,
       CASE WHEN ventas <> 0 THEN CAST(devoluciones AS DOUBLE) / CAST(ventas AS DOUBLE) END AS tasa
FROM s
