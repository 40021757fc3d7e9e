-- Wide parts matrix for all three zones: one column per listed channel plus the total.
SELECT CAST(GROUPING(linea_negocio, original_alt, marca) AS INTEGER) AS nivel,
       linea_negocio, original_alt, marca,
       CAST(SUM(neto) FILTER (WHERE canal = 'ASEGURADORAS') AS DECIMAL(26,4)) AS aseguradoras,
       CAST(SUM(neto) FILTER (WHERE canal = 'E-COMMERCE') AS DECIMAL(26,4)) AS e_commerce,
       CAST(SUM(neto) FILTER (WHERE canal = 'MAYOREO') AS DECIMAL(26,4)) AS mayoreo,
       CAST(SUM(neto) FILTER (WHERE canal = 'MOSTRADOR') AS DECIMAL(26,4)) AS mostrador,
       CAST(SUM(neto) FILTER (WHERE canal = 'TALLER') AS DECIMAL(26,4)) AS taller,
       CAST(SUM(neto) AS DECIMAL(26,4)) AS total
FROM parts_feed
WHERE upper(rtrim(zona)) IN ('ZONA 1', 'ZONA 2', 'ZONA 3')
GROUP BY GROUPING SETS ((linea_negocio, original_alt, marca), (linea_negocio, original_alt), (linea_negocio), ())
