-- Each institution's impairment by report line, with each line's share.
WITH a AS (
    SELECT nombreentidad AS nombre_entidad, subcuenta, CAST(sum(total_tarjetas) AS DECIMAL(38,2)) AS amount
    FROM card_report
    WHERE subcuenta IN (SELECT subcuenta FROM risk_roles WHERE rol = 'deterioro')
    GROUP BY nombreentidad, subcuenta
)
SELECT nombre_entidad, subcuenta, amount,
       CAST(amount AS DOUBLE) / NULLIF(CAST(sum(amount) OVER (PARTITION BY nombre_entidad) AS DOUBLE), 0) AS share
FROM a
