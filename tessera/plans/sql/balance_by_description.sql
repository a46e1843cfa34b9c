-- Total value per label containing 'Saldo' at 2025-12-31.
SELECT descripcion, CAST(sum(total_tarjetas) AS DECIMAL(38,2)) AS total_valor
FROM card_report
WHERE fechacorte = DATE '2025-12-31' AND contains(descripcion, 'Saldo')
GROUP BY descripcion
