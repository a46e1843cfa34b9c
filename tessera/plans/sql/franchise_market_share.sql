-- Portfolio per franchise code at 2025-12-31 and its share of that cut-off's market.
WITH a AS (
    SELECT cod_uca, CAST(sum(total_tarjetas) AS DECIMAL(38,2)) AS portfolio
    FROM card_report
    WHERE fechacorte = DATE '2025-12-31' AND subcuenta IN (SELECT subcuenta FROM risk_roles WHERE rol = 'cartera')
    GROUP BY cod_uca
)
SELECT cod_uca, portfolio, CAST(portfolio AS DOUBLE) / NULLIF(CAST((SELECT sum(portfolio) FROM a) AS DOUBLE), 0) AS share FROM a
