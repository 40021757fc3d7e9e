-- Current version of every usable header (id and version time set, known class).
SELECT * FROM doc_headers
WHERE id IS NOT NULL AND fecha_modificacion IS NOT NULL AND sw IN (46, 2, 1, -1, 12, 47)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1
