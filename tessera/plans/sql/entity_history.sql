-- Periods in which an institution code kept its usual name and type.
WITH c AS (
    SELECT codigoentidad, fechacorte, tipoentidad, count(*) AS n,
           trim(regexp_replace(upper(nombreentidad), '[\s\x{00A0}]+', ' ', 'g')) AS nombre_entidad
    FROM card_report WHERE nombreentidad IS NOT NULL
    GROUP BY ALL
), u AS (
    SELECT * FROM c
    QUALIFY row_number() OVER (PARTITION BY codigoentidad, fechacorte ORDER BY n DESC, tipoentidad, nombre_entidad) = 1
), s AS (
    SELECT * FROM u
    WINDOW w AS (PARTITION BY codigoentidad ORDER BY fechacorte)
    QUALIFY lag(nombre_entidad) OVER w IS DISTINCT FROM nombre_entidad OR lag(tipoentidad) OVER w IS DISTINCT FROM tipoentidad
)
SELECT codigoentidad, nombre_entidad, tipoentidad, fechacorte AS valid_from,
       CAST(lead(fechacorte) OVER (PARTITION BY codigoentidad ORDER BY fechacorte) - INTERVAL 1 DAY AS DATE) AS valid_to
FROM s
