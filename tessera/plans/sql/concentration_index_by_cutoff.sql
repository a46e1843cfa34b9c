-- Herfindahl-Hirschman index of institution portfolio shares per cut-off.
WITH p AS (
    SELECT fechacorte, nombreentidad, sum(total_tarjetas) AS portfolio
    FROM card_report
    WHERE subcuenta IN (SELECT subcuenta FROM risk_roles WHERE rol = 'cartera') AND total_tarjetas IS NOT NULL
    GROUP BY fechacorte, nombreentidad
)
SELECT fechacorte, CAST(count(*) AS BIGINT) AS institutions, CAST(sum(portfolio) AS DECIMAL(38,2)) AS portfolio,
       sum(CAST(portfolio AS DOUBLE) * CAST(portfolio AS DOUBLE))
           / NULLIF(CAST(sum(portfolio) AS DOUBLE) * CAST(sum(portfolio) AS DOUBLE), 0) AS hhi
FROM p GROUP BY fechacorte
