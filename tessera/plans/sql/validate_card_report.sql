-- Rows breaking each rule of the star build.
WITH c AS (
    SELECT
        count(*) FILTER (WHERE nombreentidad IS NULL) AS null_name,
        count(*) FILTER (WHERE descripcion IS NULL) AS null_description,
        count(*) FILTER (WHERE subcuenta IS NULL) AS null_code,
        count(*) FILTER (WHERE subcuenta IS NOT NULL AND subcuenta NOT IN (5, 10, 15, 20, 25, 30, 35, 40, 45, 50, 55, 60, 65, 70, 75, 80, 85, 90, 110, 115)) AS unlisted_code,
        count(*) FILTER (WHERE tipoentidad IS NULL OR tipoentidad NOT IN (1, 4, 32, 118)) AS unknown_entity_type,
        count(*) FILTER (WHERE fechacorte IS NULL) AS null_cutoff,
        count(*) FILTER (WHERE total_tarjetas IS NULL) AS null_value,
        count(*) FILTER (WHERE persona_natural IS NOT NULL AND NOT regexp_full_match(persona_natural, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?')) AS bad_individual_number
    FROM card_report
)
SELECT rule, CAST(rows AS BIGINT) AS rows FROM c UNPIVOT (rows FOR rule IN (
    null_name, null_description, null_code, unlisted_code, unknown_entity_type, null_cutoff, null_value, bad_individual_number))
