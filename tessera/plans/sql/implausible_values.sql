-- Values more than ten times above or below the median of up to twelve earlier ones.
WITH lines AS (
  SELECT codigoentidad, cod_uca, subcuenta, fechacorte, min(total_tarjetas) AS total_tarjetas
  FROM (SELECT *, replace(replace(persona_natural, '.', ''), ',', '.')::DECIMAL(24,2) AS natural_value FROM card_report)
  WHERE subcuenta IS NOT NULL
  GROUP BY ALL
  HAVING greatest(count(DISTINCT natural_value), count(DISTINCT persona_juridica), count(DISTINCT total_tarjetas)) <= 1
), listed AS (
  SELECT *, list_sort(list(total_tarjetas) OVER (
    PARTITION BY codigoentidad, cod_uca, subcuenta ORDER BY fechacorte ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)) AS earlier
  FROM lines WHERE total_tarjetas IS NOT NULL
), judged AS (
  SELECT *, CAST((earlier[(len(earlier) + 1) // 2] + earlier[len(earlier) // 2 + 1]) * 0.5 AS DECIMAL(38,3)) AS usual_value
  FROM listed WHERE len(earlier) >= 6
)
SELECT codigoentidad, cod_uca, subcuenta, fechacorte, total_tarjetas, usual_value
FROM judged
WHERE usual_value > 0 AND (total_tarjetas > 10 * usual_value OR 10 * total_tarjetas < usual_value)
