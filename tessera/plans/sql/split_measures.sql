-- The fact's value split into a peso amount and a unit count.
WITH entities AS (
    SELECT nombreentidad AS name, row_number() OVER (ORDER BY nombreentidad) AS k
    FROM (SELECT DISTINCT nombreentidad FROM card_report WHERE nombreentidad IS NOT NULL)
), labels AS (
    SELECT descripcion AS name, row_number() OVER (ORDER BY descripcion) AS k
    FROM (SELECT DISTINCT descripcion FROM card_report WHERE descripcion IS NOT NULL)
), fact AS (
    SELECT CAST(e.k AS INTEGER) AS id_nombre_entidad, r.cod_uca, CAST(l.k AS INTEGER) AS id_descripcion,
           CAST(strftime(r.fechacorte, '%Y%m%d') AS INTEGER) AS id_fecha,
           CASE WHEN r.subcuenta IN (5, 10, 15, 20, 25, 30, 110, 115) THEN 2 ELSE 1 END AS id_tipo_metrica,
           r.total_tarjetas AS valor
    FROM card_report r
    LEFT JOIN entities e ON e.name = r.nombreentidad
    LEFT JOIN labels l ON l.name = r.descripcion
)
SELECT id_nombre_entidad, cod_uca, id_descripcion, id_fecha, id_tipo_metrica,
       CASE WHEN id_tipo_metrica = 1 THEN valor END AS monto_total,
       CASE WHEN id_tipo_metrica = 2 THEN valor END AS cantidad_tarjetas
FROM fact
