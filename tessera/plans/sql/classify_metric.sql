-- Metric type and row count of each distinct code.
SELECT subcuenta,
       CASE WHEN subcuenta IN (5, 10, 15, 20, 25, 30, 110, 115) THEN 2 ELSE 1 END AS id_tipo_metrica,
       CAST(count(*) AS BIGINT) AS rows
FROM card_report GROUP BY subcuenta
