-- Dense rank of institutions by point-in-time risk index within each cut-off.
WITH m AS (
    SELECT nombreentidad AS nombre_entidad, fechacorte,
           CAST(sum(CASE WHEN subcuenta IN (SELECT subcuenta FROM risk_roles WHERE rol = 'cartera') THEN total_tarjetas END) AS DECIMAL(38,2)) AS portfolio,
           CAST(sum(CASE WHEN subcuenta IN (SELECT subcuenta FROM risk_roles WHERE rol = 'deterioro') THEN total_tarjetas END) AS DECIMAL(38,2)) AS impairment
    FROM card_report GROUP BY nombreentidad, fechacorte
), i AS (
    SELECT nombre_entidad, fechacorte, CAST(impairment AS DOUBLE) / NULLIF(CAST(portfolio AS DOUBLE), 0) AS risk_index FROM m
)
SELECT nombre_entidad, fechacorte, risk_index,
       CAST(CASE WHEN risk_index IS NOT NULL THEN dense_rank() OVER (PARTITION BY fechacorte ORDER BY risk_index DESC NULLS LAST) END AS INTEGER) AS rank
FROM i
