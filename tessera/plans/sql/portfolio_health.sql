-- One market-wide row of portfolio, impairment and their ratio.
WITH m AS (
    SELECT CAST(sum(CASE WHEN subcuenta IN (SELECT subcuenta FROM risk_roles WHERE rol = 'cartera') THEN total_tarjetas END) AS DECIMAL(38,2)) AS portfolio,
           CAST(sum(CASE WHEN subcuenta IN (SELECT subcuenta FROM risk_roles WHERE rol = 'deterioro') THEN total_tarjetas END) AS DECIMAL(38,2)) AS impairment
    FROM card_report
)
SELECT *, CAST(impairment AS DOUBLE) / NULLIF(CAST(portfolio AS DOUBLE), 0) AS risk_index FROM m
