-- Total value per label containing 'Saldo' at 2025-12-31 for the institution name with the most such lines.
WITH balance_lines AS (
  SELECT * FROM card_report
  WHERE fechacorte = DATE '2025-12-31' AND contains(descripcion, 'Saldo') AND nombreentidad IS NOT NULL
), largest AS (
  SELECT nombreentidad FROM balance_lines GROUP BY nombreentidad ORDER BY count(*) DESC, nombreentidad LIMIT 1
)
SELECT descripcion, CAST(sum(total_tarjetas) AS DECIMAL(38,2)) AS total_valor
FROM balance_lines JOIN largest USING (nombreentidad)
GROUP BY descripcion
