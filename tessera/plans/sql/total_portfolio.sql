-- Portfolio per institution name.
SELECT nombreentidad AS nombre_entidad,
       CAST(sum(CASE WHEN subcuenta IN (SELECT subcuenta FROM risk_roles WHERE rol = 'cartera') THEN total_tarjetas END) AS DECIMAL(38,2)) AS portfolio
FROM card_report GROUP BY nombreentidad
