-- Per work order, the non-NC billing document with the greatest type description (ties: smallest id).
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1), c AS (
  SELECT * FROM h WHERE sw IN (1, -1) AND id_cot_cotizacion_sig IS NOT NULL AND NOT upper(tipo_descripcion) LIKE 'NC%')
SELECT id_cot_cotizacion_sig AS id_orden, id AS id_documento, tipo_descripcion FROM c
QUALIFY row_number() OVER (PARTITION BY id_cot_cotizacion_sig ORDER BY tipo_descripcion DESC, id) = 1
