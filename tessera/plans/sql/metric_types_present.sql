-- Metric types occurring in the fact.
SELECT DISTINCT CASE WHEN subcuenta IN (5, 10, 15, 20, 25, 30, 110, 115) THEN 2 ELSE 1 END AS id_tipo_metrica FROM card_report
