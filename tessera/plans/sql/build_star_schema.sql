-- Fact of the star: one row per report row, keys numbered in code-point order.
WITH entities AS (
    SELECT nombreentidad AS name, row_number() OVER (ORDER BY nombreentidad) AS k
    FROM (SELECT DISTINCT nombreentidad FROM card_report WHERE nombreentidad IS NOT NULL)
), labels AS (
    SELECT descripcion AS name, row_number() OVER (ORDER BY descripcion) AS k
    FROM (SELECT DISTINCT descripcion FROM card_report WHERE descripcion IS NOT NULL)
)
SELECT
    r.tipoentidad AS id_tipo_entidad,
    r.cod_uca,
    CAST(replace(replace(r.persona_natural, '.', ''), ',', '.') AS DECIMAL(24,2)) AS persona_natural,
    r.persona_juridica,
    r.total_tarjetas AS valor,
    CAST(e.k AS INTEGER) AS id_nombre_entidad,
    CAST(l.k AS INTEGER) AS id_descripcion,
    CASE WHEN r.subcuenta IN (5, 10, 15, 20, 25, 30, 110, 115) THEN 2 ELSE 1 END AS id_tipo_metrica,
    CAST(strftime(r.fechacorte, '%Y%m%d') AS INTEGER) AS id_fecha
FROM card_report r
LEFT JOIN entities e ON e.name = r.nombreentidad
LEFT JOIN labels l ON l.name = r.descripcion
