-- Pairs of different names that are one or two edits apart. '~' stands for ñ, as levenshtein compares bytes.
WITH names AS (
  SELECT translate(lower(rtrim(razon_social)), 'áéíóúüñ', 'aeiouu~') AS texto,
         min(id) AS id, arg_min(razon_social, id) AS nombre, count(*) AS partes
  FROM parties WHERE razon_social IS NOT NULL GROUP BY 1)
SELECT a.id AS id_1, b.id AS id_2, a.nombre AS nombre_1, b.nombre AS nombre_2,
       levenshtein(a.texto, b.texto) AS distancia, a.partes + b.partes AS registros
FROM names a JOIN names b ON a.id < b.id AND levenshtein(a.texto, b.texto) <= 2
