-- Impairment per institution name.
SELECT nombreentidad AS nombre_entidad,
       CAST(sum(CASE WHEN subcuenta IN (SELECT subcuenta FROM risk_roles WHERE rol = 'deterioro') THEN total_tarjetas END) AS DECIMAL(38,2)) AS impairment
FROM card_report GROUP BY nombreentidad
