-- Total, applied payments and unpaid balance of every invoice and credit note.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1)
SELECT id, total_total AS total, CAST(coalesce(valor_aplicado, 0) AS DECIMAL(16,4)) AS aplicado,
       CAST(total_total - coalesce(valor_aplicado, 0) AS DECIMAL(17,4)) AS saldo
FROM h WHERE sw IN (1, -1)
