-- Body-shop business line of every item used on a document line.
SELECT c.id AS id_cot_item,
       CASE WHEN c.id_cot_grupo IN (1321, 1322, 1323, 1326) THEN c.grupo
            WHEN c.id_cot_grupo = 1337 THEN 'TOT'
            WHEN upper(c.subgrupo) LIKE '%TAL%' THEN substr(c.subgrupo, strpos(c.subgrupo, '-') + 1, 6)
            ELSE 'VEHICULOS' END AS linea
FROM catalog c
WHERE c.id_cot_grupo IN (1321, 1322, 1323, 1326, 1337, 1332, 1341)
  AND c.id IN (SELECT id_cot_item FROM doc_lines)
