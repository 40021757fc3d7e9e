-- What each payer owes on 2024-01-01, by age of the invoice.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1),
d AS (SELECT id_cot_cliente, sw, fecha, total_total - coalesce(valor_aplicado, 0) AS saldo,
             date_diff('day', CAST(fecha AS DATE), DATE '2024-01-01') AS dias
      FROM h WHERE sw IN (1, -1) AND coalesce(anulada, 0) <> 4 AND es_remision IS NULL AND es_traslado IS NULL AND fecha < TIMESTAMP '2024-01-01'),
s AS (SELECT id_cot_cliente AS id_cliente,
             coalesce(sum(saldo) FILTER (WHERE sw = 1 AND dias <= 30), 0) AS dias_0_30,
             coalesce(sum(saldo) FILTER (WHERE sw = 1 AND dias BETWEEN 31 AND 60), 0) AS dias_31_60,
             coalesce(sum(saldo) FILTER (WHERE sw = 1 AND dias BETWEEN 61 AND 90), 0) AS dias_61_90,
             coalesce(sum(saldo) FILTER (WHERE sw = 1 AND dias > 90), 0) AS dias_91_mas,
             coalesce(sum(abs(saldo)) FILTER (WHERE sw = -1), 0) AS creditos,
             min(fecha) FILTER (WHERE sw = 1 AND saldo > 0) AS mas_antigua
      FROM d WHERE saldo <> 0 GROUP BY 1)
SELECT id_cliente, p.razon_social, dias_0_30, dias_31_60, dias_61_90, dias_91_mas, creditos,
       dias_0_30 + dias_31_60 + dias_61_90 + dias_91_mas - creditos AS neto, mas_antigua
FROM s LEFT JOIN parties p ON p.id = id_cliente
