-- Display position of the parts matrix row groups (all three zones).
WITH g AS (
  SELECT CAST(GROUPING(linea_negocio, original_alt, marca) AS INTEGER) AS nivel,
         linea_negocio, original_alt, marca
  FROM parts_feed
  WHERE upper(rtrim(zona)) IN ('ZONA 1', 'ZONA 2', 'ZONA 3')
  GROUP BY GROUPING SETS ((linea_negocio, original_alt, marca), (linea_negocio, original_alt), (linea_negocio), ())
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY
         CASE WHEN nivel = 7 THEN 1 ELSE 0 END,
         CASE WHEN nivel & 4 <> 0 THEN 0 ELSE 1 END, linea_negocio NULLS FIRST,
         CASE WHEN nivel & 2 <> 0 THEN 0 ELSE 1 END, original_alt NULLS FIRST,
         CASE WHEN nivel & 1 <> 0 THEN 0 ELSE 1 END, marca NULLS FIRST) AS INTEGER) AS pos,
       nivel, linea_negocio, original_alt, marca
FROM g
