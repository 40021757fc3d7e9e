-- Technicians at the month's end and labour hours billed in the month, per zone.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1), l AS (SELECT DISTINCT ON (id) * FROM doc_lines),
t AS (SELECT CAST(date_trunc('month', fecha_cierre) AS DATE) AS mes, upper(trim(zona)) AS z, count(DISTINCT cod_mf) AS tecnicos
      FROM staff_months
      WHERE fecha_cierre = last_day(fecha_cierre) AND cod_emp IN (1, 2, 3, 10) AND upper(trim(u_linea_dist)) = 'T'
        AND TRY_CAST(trim(u_linea_negocio) AS INTEGER) = 5 AND u_departamento IS NOT NULL
        AND upper(trim(desc_fco)) IN ('MECANICA / TECNICOS INTERNOS', 'COLISIÓN / TECNICOS INTERNOS')
      GROUP BY 1, 2),
w AS (SELECT CAST(date_trunc('month', l.fecha_tran) AS DATE) AS mes, upper(trim(b.zona)) AS z, sum(abs(coalesce(l.tiempo, 0)) * h.sw) AS horas
      FROM l JOIN h ON h.id = l.id_cot_cotizacion LEFT JOIN branches b ON b.id = h.id_cot_bodega
      WHERE h.sw IN (1, -1) AND coalesce(anulada, 0) <> 4 AND es_remision IS NULL AND es_traslado IS NULL AND h.id_emp IN (1, 2, 3, 10)
        AND l.tipo_operacion = 'MANO DE OBRA' AND l.id_operario IS NOT NULL
      GROUP BY 1, 2),
u AS (SELECT mes, z, tecnicos, 0 AS horas FROM t UNION ALL SELECT mes, z, 0, horas FROM w)
SELECT mes, CAST(CASE z WHEN 'ZONA 1' THEN 1 WHEN 'ZONA 2' THEN 2 WHEN 'ZONA 3' THEN 3 END AS INTEGER) AS id_zona,
       CAST(sum(tecnicos) AS BIGINT) AS tecnicos, CAST(sum(horas) AS DECIMAL(20,2)) AS horas,
       CAST(sum(horas) AS DOUBLE) / nullif(sum(tecnicos), 0) AS horas_por_tecnico
FROM u GROUP BY 1, 2
