-- Codes that are NULL or outside the concept list, with rows and total value.
SELECT subcuenta, CAST(count(*) AS BIGINT) AS rows, CAST(sum(total_tarjetas) AS DECIMAL(38,2)) AS total_valor
FROM card_report
WHERE subcuenta IS NULL OR subcuenta NOT IN (5, 10, 15, 20, 25, 30, 35, 40, 45, 50, 55, 60, 65, 70, 75, 80, 85, 90, 110, 115)
GROUP BY subcuenta
