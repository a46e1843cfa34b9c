-- Purchases per franchise code and month, cumulated from January, and the same months of the year before.
WITH m AS (
    SELECT cod_uca, CAST(year(fechacorte) AS INTEGER) AS anio, CAST(month(fechacorte) AS INTEGER) AS mes_num,
           CAST(sum(total_tarjetas) AS DECIMAL(38,2)) AS amount
    FROM card_report WHERE subcuenta IN (35, 45, 55)
    GROUP BY ALL
), y AS (
    SELECT m.*,
           (SELECT CAST(sum(x.amount) AS DECIMAL(38,2)) FROM m x
            WHERE x.cod_uca = m.cod_uca AND x.anio = m.anio AND x.mes_num <= m.mes_num) AS year_to_date,
           (SELECT CAST(sum(x.amount) AS DECIMAL(38,2)) FROM m x
            WHERE x.cod_uca = m.cod_uca AND x.anio = m.anio - 1 AND x.mes_num <= m.mes_num) AS prior_year_to_date
    FROM m
)
SELECT *, CAST(year_to_date AS DOUBLE) / NULLIF(CAST(prior_year_to_date AS DOUBLE), 0) AS ratio FROM y
