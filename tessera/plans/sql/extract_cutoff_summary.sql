-- Valid extract lines, keys and files per cut-off, and whether the cut-off is new.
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
)
SELECT fechacorte, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT (codigoentidad, cod_uca, subcuenta)) AS BIGINT) AS report_keys,
       CAST(count(DISTINCT archivo) AS BIGINT) AS files,
       fechacorte NOT IN (SELECT DISTINCT fechacorte FROM card_report WHERE fechacorte IS NOT NULL) AS is_new
FROM valid GROUP BY fechacorte
