-- Year, make and model of each vehicle; attributes override multi-brand or generic models.
-- A vehicle with differing attribute rows takes the greatest (campo_11, campo_12, campo_13).
WITH a AS (
  SELECT id_cot_item_lote AS id, max({'c11': campo_11, 'c12': campo_12, 'c13': campo_13}) AS t
  FROM doc_attributes WHERE id_cot_item_lote IS NOT NULL GROUP BY 1
), j AS (
  SELECT v.id, c.codigo, c.marca, c.descripcion, c.id_veh_ano, a.t.c11 AS c11, a.t.c12 AS c12,
         TRY_CAST(round(TRY_CAST(trim(a.t.c13) AS DECIMAL(38,12)), 0) AS INTEGER) AS y
  FROM vehicles v LEFT JOIN catalog c ON c.id = v.id_cot_item LEFT JOIN a ON a.id = v.id
)
SELECT id,
       CAST(CASE WHEN coalesce(marca LIKE '%MULTIMARCA%' OR codigo LIKE '%ALL%', false)
            THEN CASE WHEN y IS NOT NULL AND y <> 0 THEN y ELSE id_veh_ano END ELSE id_veh_ano END AS INTEGER) AS anio,
       CASE WHEN coalesce(marca LIKE '%MULTIMARCA%' OR codigo LIKE '%ALL%', false)
            THEN CASE WHEN c11 IS NOT NULL THEN substr(c11, 3) ELSE marca END ELSE marca END AS marca,
       CASE WHEN coalesce(marca LIKE '%MULTIMARCA%' OR codigo LIKE '%ALL%', false)
            THEN CASE WHEN c12 IS NOT NULL AND c12 <> '' THEN c12 ELSE descripcion END ELSE descripcion END AS modelo
FROM j
