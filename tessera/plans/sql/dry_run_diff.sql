-- Rows of each star table only in the star of the report and only in the star of the merged report.
-- The two literal dimensions (entity types, metrics) are the same in both stars.
WITH lines AS (
    SELECT archivo, extraido_en, linea, texto FROM report_exports
), headers AS (
    SELECT archivo, list_transform(string_split(regexp_replace(texto, '^\x{FEFF}', ''), ','), lambda n: upper(n)) AS names
    FROM lines WHERE linea = 1
), split AS (
    SELECT l.archivo, l.extraido_en, l.linea, l.texto, h.names,
           list_transform(regexp_extract_all(',' || l.texto, ',("(?:[^"]|"")*"|[^,]*)', 1),
                          lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                    THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
    FROM lines l LEFT JOIN headers h ON h.archivo = l.archivo
    WHERE l.linea <> 1
), named AS (
    SELECT archivo, extraido_en, linea, texto,
           coalesce(len(names) = 11 AND len(fields) = 11
                    AND list_position(names, 'TIPOENTIDAD') > 0 AND list_position(names, 'CODIGOENTIDAD') > 0
                    AND list_position(names, 'NOMBREENTIDAD') > 0 AND list_position(names, 'FECHACORTE') > 0
                    AND list_position(names, 'COD_UCA') > 0 AND list_position(names, 'NOMBRE_UCA') > 0
                    AND list_position(names, 'SUBCUENTA') > 0 AND list_position(names, 'DESCRIPCION') > 0
                    AND list_position(names, 'PERSONA_NATURAL') > 0 AND list_position(names, 'PERSONA_JURIDICA') > 0
                    AND list_position(names, 'TOTAL_TARJETAS') > 0, false) AS count_ok,
           fields[list_position(names, 'TIPOENTIDAD')] AS t_tipoentidad,
           fields[list_position(names, 'CODIGOENTIDAD')] AS t_codigoentidad,
           fields[list_position(names, 'NOMBREENTIDAD')] AS t_nombreentidad,
           fields[list_position(names, 'FECHACORTE')] AS t_fechacorte,
           fields[list_position(names, 'COD_UCA')] AS t_cod_uca,
           fields[list_position(names, 'NOMBRE_UCA')] AS t_nombre_uca,
           fields[list_position(names, 'SUBCUENTA')] AS t_subcuenta,
           fields[list_position(names, 'DESCRIPCION')] AS t_descripcion,
           fields[list_position(names, 'PERSONA_NATURAL')] AS t_persona_natural,
           fields[list_position(names, 'PERSONA_JURIDICA')] AS t_persona_juridica,
           fields[list_position(names, 'TOTAL_TARJETAS')] AS t_total_tarjetas
    FROM split
), checked AS (
    SELECT *,
           CASE
               WHEN NOT count_ok THEN 'field_count'
               WHEN NOT (regexp_full_match(t_tipoentidad, '-?[0-9]+') AND TRY_CAST(t_tipoentidad AS INTEGER) IS NOT NULL
                         AND regexp_full_match(t_codigoentidad, '-?[0-9]+') AND TRY_CAST(t_codigoentidad AS BIGINT) IS NOT NULL
                         AND regexp_full_match(t_cod_uca, '-?[0-9]+') AND TRY_CAST(t_cod_uca AS INTEGER) IS NOT NULL
                         AND regexp_full_match(t_subcuenta, '-?[0-9]+') AND TRY_CAST(t_subcuenta AS INTEGER) IS NOT NULL) THEN 'bad_integer'
               WHEN NOT coalesce(regexp_full_match(t_fechacorte, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                                 AND try_strptime(t_fechacorte, '%d/%m/%Y') IS NOT NULL, false) THEN 'bad_date'
               WHEN NOT coalesce(regexp_full_match(t_persona_natural, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?')
                                 AND regexp_full_match(t_persona_juridica, '-?[0-9]+(\.[0-9]+)?')
                                 AND TRY_CAST(t_persona_juridica AS DECIMAL(24,2)) IS NOT NULL
                                 AND regexp_full_match(t_total_tarjetas, '-?[0-9]+(\.[0-9]+)?')
                                 AND TRY_CAST(t_total_tarjetas AS DECIMAL(24,2)) IS NOT NULL, false) THEN 'bad_number'
           END AS motivo
    FROM named
), valid AS (
    SELECT CAST(t_tipoentidad AS INTEGER) AS tipoentidad, CAST(t_codigoentidad AS BIGINT) AS codigoentidad,
           t_nombreentidad AS nombreentidad, CAST(strptime(t_fechacorte, '%d/%m/%Y') AS DATE) AS fechacorte,
           CAST(t_cod_uca AS INTEGER) AS cod_uca, t_nombre_uca AS nombre_uca, CAST(t_subcuenta AS INTEGER) AS subcuenta,
           t_descripcion AS descripcion, t_persona_natural AS persona_natural,
           CAST(t_persona_juridica AS DECIMAL(24,2)) AS persona_juridica, CAST(t_total_tarjetas AS DECIMAL(24,2)) AS total_tarjetas,
           archivo, extraido_en, linea
    FROM checked WHERE motivo IS NULL
), latest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY codigoentidad, cod_uca, subcuenta, fechacorte
                               ORDER BY extraido_en DESC, archivo DESC, linea DESC) = 1
), merged AS (
    SELECT b.* FROM card_report b
    WHERE NOT EXISTS (SELECT 1 FROM latest x WHERE x.codigoentidad = b.codigoentidad AND x.cod_uca = b.cod_uca
                      AND x.subcuenta = b.subcuenta AND x.fechacorte = b.fechacorte)
    UNION ALL
    SELECT tipoentidad, codigoentidad, nombreentidad, fechacorte, cod_uca, nombre_uca, subcuenta, descripcion,
           persona_natural, persona_juridica, total_tarjetas FROM latest
), p_entities AS (
    SELECT nombre_entidad, row_number() OVER (ORDER BY nombre_entidad ASC NULLS LAST) AS id_nombre_entidad
    FROM (SELECT DISTINCT nombreentidad AS nombre_entidad FROM card_report)
), p_labels AS (
    SELECT descripcion, row_number() OVER (ORDER BY descripcion ASC NULLS LAST) AS id_descripcion
    FROM (SELECT DISTINCT descripcion FROM card_report)
), p_uca AS (
    SELECT DISTINCT cod_uca, nombre_uca FROM card_report
), p_dates AS (
    SELECT CAST(strftime(fecha_corte, '%Y%m%d') AS INTEGER) AS id_fecha, fecha_corte,
           day(fecha_corte) AS dia_num, month(fecha_corte) AS mes_num, year(fecha_corte) AS anio,
           (['domingo', 'lunes', 'martes', 'miércoles', 'jueves', 'viernes', 'sábado'])[dayofweek(fecha_corte) + 1] AS dia_name,
           (['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre', 'octubre', 'noviembre', 'diciembre'])[month(fecha_corte)] AS mes_name,
           day(fecha_corte) = max(day(fecha_corte)) OVER (PARTITION BY year(fecha_corte), month(fecha_corte)) AS final_mes
    FROM (SELECT DISTINCT fechacorte AS fecha_corte FROM card_report WHERE fechacorte IS NOT NULL)
), p_fact AS (
    SELECT r.tipoentidad AS id_tipo_entidad, r.cod_uca,
           CAST(replace(replace(r.persona_natural, '.', ''), ',', '.') AS DECIMAL(24,2)) AS persona_natural,
           r.persona_juridica, r.total_tarjetas AS valor, e.id_nombre_entidad, l.id_descripcion,
           CASE WHEN r.subcuenta IN (5, 10, 15, 20, 25, 30, 110, 115) THEN 2 ELSE 1 END AS id_tipo_metrica,
           CAST(strftime(r.fechacorte, '%Y%m%d') AS INTEGER) AS id_fecha
    FROM card_report r
    LEFT JOIN p_entities e ON e.nombre_entidad = r.nombreentidad
    LEFT JOIN p_labels l ON l.descripcion = r.descripcion
), r_entities AS (
    SELECT nombre_entidad, row_number() OVER (ORDER BY nombre_entidad ASC NULLS LAST) AS id_nombre_entidad
    FROM (SELECT DISTINCT nombreentidad AS nombre_entidad FROM merged)
), r_labels AS (
    SELECT descripcion, row_number() OVER (ORDER BY descripcion ASC NULLS LAST) AS id_descripcion
    FROM (SELECT DISTINCT descripcion FROM merged)
), r_uca AS (
    SELECT DISTINCT cod_uca, nombre_uca FROM merged
), r_dates AS (
    SELECT CAST(strftime(fecha_corte, '%Y%m%d') AS INTEGER) AS id_fecha, fecha_corte,
           day(fecha_corte) AS dia_num, month(fecha_corte) AS mes_num, year(fecha_corte) AS anio,
           (['domingo', 'lunes', 'martes', 'miércoles', 'jueves', 'viernes', 'sábado'])[dayofweek(fecha_corte) + 1] AS dia_name,
           (['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre', 'octubre', 'noviembre', 'diciembre'])[month(fecha_corte)] AS mes_name,
           day(fecha_corte) = max(day(fecha_corte)) OVER (PARTITION BY year(fecha_corte), month(fecha_corte)) AS final_mes
    FROM (SELECT DISTINCT fechacorte AS fecha_corte FROM merged WHERE fechacorte IS NOT NULL)
), r_fact AS (
    SELECT r.tipoentidad AS id_tipo_entidad, r.cod_uca,
           CAST(replace(replace(r.persona_natural, '.', ''), ',', '.') AS DECIMAL(24,2)) AS persona_natural,
           r.persona_juridica, r.total_tarjetas AS valor, e.id_nombre_entidad, l.id_descripcion,
           CASE WHEN r.subcuenta IN (5, 10, 15, 20, 25, 30, 110, 115) THEN 2 ELSE 1 END AS id_tipo_metrica,
           CAST(strftime(r.fechacorte, '%Y%m%d') AS INTEGER) AS id_fecha
    FROM merged r
    LEFT JOIN r_entities e ON e.nombre_entidad = r.nombreentidad
    LEFT JOIN r_labels l ON l.descripcion = r.descripcion
)
SELECT 'fact_tarjetas_credito_debito' AS table_name,
       CAST((SELECT count(*) FROM (SELECT * FROM p_fact EXCEPT ALL SELECT * FROM r_fact)) AS BIGINT) AS only_published,
       CAST((SELECT count(*) FROM (SELECT * FROM r_fact EXCEPT ALL SELECT * FROM p_fact)) AS BIGINT) AS only_rebuilt
UNION ALL
SELECT 'dim_tipo_entidad', CAST(0 AS BIGINT), CAST(0 AS BIGINT)
UNION ALL
SELECT 'dim_nombre_entidad' AS table_name,
       CAST((SELECT count(*) FROM (SELECT * FROM p_entities EXCEPT ALL SELECT * FROM r_entities)) AS BIGINT) AS only_published,
       CAST((SELECT count(*) FROM (SELECT * FROM r_entities EXCEPT ALL SELECT * FROM p_entities)) AS BIGINT) AS only_rebuilt
UNION ALL
SELECT 'dim_uca' AS table_name,
       CAST((SELECT count(*) FROM (SELECT * FROM p_uca EXCEPT ALL SELECT * FROM r_uca)) AS BIGINT) AS only_published,
       CAST((SELECT count(*) FROM (SELECT * FROM r_uca EXCEPT ALL SELECT * FROM p_uca)) AS BIGINT) AS only_rebuilt
UNION ALL
SELECT 'dim_descripcion' AS table_name,
       CAST((SELECT count(*) FROM (SELECT * FROM p_labels EXCEPT ALL SELECT * FROM r_labels)) AS BIGINT) AS only_published,
       CAST((SELECT count(*) FROM (SELECT * FROM r_labels EXCEPT ALL SELECT * FROM p_labels)) AS BIGINT) AS only_rebuilt
UNION ALL
SELECT 'dim_metrica', CAST(0 AS BIGINT), CAST(0 AS BIGINT)
UNION ALL
SELECT 'dim_fecha' AS table_name,
       CAST((SELECT count(*) FROM (SELECT * FROM p_dates EXCEPT ALL SELECT * FROM r_dates)) AS BIGINT) AS only_published,
       CAST((SELECT count(*) FROM (SELECT * FROM r_dates EXCEPT ALL SELECT * FROM p_dates)) AS BIGINT) AS only_rebuilt
