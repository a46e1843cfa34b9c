-- Violation counts of the star: lost rows, orphan keys, key constraints and the metric domain.
WITH entities AS (
    SELECT nombreentidad AS name, row_number() OVER (ORDER BY nombreentidad) AS k
    FROM (SELECT DISTINCT nombreentidad FROM card_report WHERE nombreentidad IS NOT NULL)
), labels AS (
    SELECT descripcion AS name, row_number() OVER (ORDER BY descripcion) AS k
    FROM (SELECT DISTINCT descripcion FROM card_report WHERE descripcion IS NOT NULL)
), fact AS (
    SELECT r.tipoentidad AS id_tipo_entidad, r.cod_uca, CAST(e.k AS INTEGER) AS id_nombre_entidad,
           CAST(l.k AS INTEGER) AS id_descripcion,
           CASE WHEN r.subcuenta IN (5, 10, 15, 20, 25, 30, 110, 115) THEN 2 ELSE 1 END AS id_tipo_metrica,
           CAST(strftime(r.fechacorte, '%Y%m%d') AS INTEGER) AS id_fecha
    FROM card_report r
    LEFT JOIN entities e ON e.name = r.nombreentidad
    LEFT JOIN labels l ON l.name = r.descripcion
), entity_types AS (
    SELECT * FROM (VALUES (1, 'Bancos Comerciales'), (4, 'Compañías de Financiamiento'), (32, 'Cooperativas Financieras'),
                          (118, 'Redes de Procesamiento, Pagos y Servicios')) t(id_tipo_entidad, nombre_tipo_entidad)
), metrics AS (
    SELECT * FROM (VALUES (1, 'Monto financiero', 'Pesos (COP)', 'Valores monetarios absolutos (Saldos, comisiones, tasas)'),
                          (2, 'Cantidad / Conteo', 'Unidades', 'Conteos físicos (Número de tarjetas, transacciones)'))
           t(id_tipo_metrica, tipo_metrica, medida, metrica_descripcion)
), dim_entity AS (
    SELECT nombre_entidad, row_number() OVER (ORDER BY nombre_entidad ASC NULLS LAST) AS id_nombre_entidad
    FROM (SELECT DISTINCT nombreentidad AS nombre_entidad FROM card_report)
), dim_label AS (
    SELECT descripcion, row_number() OVER (ORDER BY descripcion ASC NULLS LAST) AS id_descripcion
    FROM (SELECT DISTINCT descripcion FROM card_report)
), dim_uca AS (
    SELECT DISTINCT cod_uca, nombre_uca FROM card_report
), dim_dates AS (
    SELECT DISTINCT CAST(strftime(fechacorte, '%Y%m%d') AS INTEGER) AS id_fecha FROM card_report WHERE fechacorte IS NOT NULL
), pairs AS (
    SELECT 'id_tipo_entidad' AS key_column, CAST(id_tipo_entidad AS BIGINT) AS key_value FROM fact
    UNION SELECT 'cod_uca', CAST(cod_uca AS BIGINT) FROM fact
    UNION SELECT 'id_nombre_entidad', CAST(id_nombre_entidad AS BIGINT) FROM fact
    UNION SELECT 'id_descripcion', CAST(id_descripcion AS BIGINT) FROM fact
    UNION SELECT 'id_tipo_metrica', CAST(id_tipo_metrica AS BIGINT) FROM fact
    UNION SELECT 'id_fecha', CAST(id_fecha AS BIGINT) FROM fact
), dim_keys AS (
    SELECT 'id_tipo_entidad' AS key_column, CAST(id_tipo_entidad AS BIGINT) AS key_value FROM entity_types
    UNION ALL SELECT 'cod_uca', CAST(cod_uca AS BIGINT) FROM dim_uca
    UNION ALL SELECT 'id_nombre_entidad', CAST(id_nombre_entidad AS BIGINT) FROM dim_entity
    UNION ALL SELECT 'id_descripcion', CAST(id_descripcion AS BIGINT) FROM dim_label
    UNION ALL SELECT 'id_tipo_metrica', CAST(id_tipo_metrica AS BIGINT) FROM metrics
    UNION ALL SELECT 'id_fecha', CAST(id_fecha AS BIGINT) FROM dim_dates
), orphans AS (
    SELECT key_column, key_value FROM pairs p
    WHERE NOT EXISTS (SELECT 1 FROM dim_keys k WHERE k.key_column = p.key_column AND k.key_value = p.key_value)
), constraints AS (
    SELECT 'dim_tipo_entidad' AS table_name, 'id_tipo_entidad' AS key_column, count(*) AS row_count,
           (SELECT count(*) FROM (SELECT id_tipo_entidad FROM entity_types WHERE id_tipo_entidad IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys,
           count(*) FILTER (WHERE id_tipo_entidad IS NULL) AS null_keys,
           count(*) FILTER (WHERE length(nombre_tipo_entidad) > 100) AS over_length
    FROM entity_types
    UNION ALL
    SELECT 'dim_nombre_entidad', 'id_nombre_entidad', count(*),
           (SELECT count(*) FROM (SELECT id_nombre_entidad FROM dim_entity GROUP BY 1 HAVING count(*) > 1)),
           count(*) FILTER (WHERE id_nombre_entidad IS NULL), 0
    FROM dim_entity
    UNION ALL
    SELECT 'dim_uca', 'cod_uca', count(*),
           (SELECT count(*) FROM (SELECT cod_uca FROM dim_uca WHERE cod_uca IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
           count(*) FILTER (WHERE cod_uca IS NULL), 0
    FROM dim_uca
    UNION ALL
    SELECT 'dim_descripcion', 'id_descripcion', count(*),
           (SELECT count(*) FROM (SELECT id_descripcion FROM dim_label GROUP BY 1 HAVING count(*) > 1)),
           count(*) FILTER (WHERE id_descripcion IS NULL), 0
    FROM dim_label
    UNION ALL
    SELECT 'dim_metrica', 'id_tipo_metrica', count(*),
           (SELECT count(*) FROM (SELECT id_tipo_metrica FROM metrics GROUP BY 1 HAVING count(*) > 1)),
           count(*) FILTER (WHERE id_tipo_metrica IS NULL),
           count(*) FILTER (WHERE length(tipo_metrica) > 50 OR length(medida) > 50 OR length(metrica_descripcion) > 255)
    FROM metrics
    UNION ALL
    SELECT 'dim_fecha', 'id_fecha', count(*),
           (SELECT count(*) FROM (SELECT id_fecha FROM dim_dates GROUP BY 1 HAVING count(*) > 1)),
           count(*) FILTER (WHERE id_fecha IS NULL), 0
    FROM dim_dates
), columns AS (
    SELECT * FROM (VALUES ('id_tipo_entidad'), ('cod_uca'), ('id_nombre_entidad'), ('id_descripcion'), ('id_tipo_metrica'), ('id_fecha')) t(key_column)
)
SELECT 'rows_lost' AS check_name, 'fact' AS subject, CAST((SELECT count(*) FROM card_report) - (SELECT count(*) FROM fact) AS BIGINT) AS violations
UNION ALL
SELECT 'orphan_keys', c.key_column, CAST((SELECT count(*) FROM orphans o WHERE o.key_column = c.key_column) AS BIGINT) FROM columns c
UNION ALL
SELECT 'duplicate_keys', table_name, CAST(duplicate_keys AS BIGINT) FROM constraints
UNION ALL
SELECT 'null_keys', table_name, CAST(null_keys AS BIGINT) FROM constraints
UNION ALL
SELECT 'metric_domain', 'fact', CAST(count(*) FILTER (WHERE id_tipo_metrica IS NULL OR id_tipo_metrica NOT IN (1, 2)) AS BIGINT) FROM fact
