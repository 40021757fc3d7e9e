-- Contact e-mail of each work order: the insurer's unless null or '0', else the customer's.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1)
SELECT o.id AS id_orden,
       CASE WHEN o.id_cot_cliente2 IS NOT NULL AND a.url IS NOT NULL AND a.url <> '0' THEN a.url ELSE c.url END AS email,
       CASE WHEN o.id_cot_cliente2 IS NOT NULL AND a.url IS NOT NULL AND a.url <> '0' THEN 'ASEGURADORA' ELSE 'CLIENTE' END AS fuente
FROM h o LEFT JOIN parties a ON a.id = o.id_cot_cliente2 LEFT JOIN parties c ON c.id = o.id_cot_cliente
WHERE o.sw = 46
