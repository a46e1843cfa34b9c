-- Report lines side by side for each institution, franchise and cut-off.
WITH lines AS (
  SELECT codigoentidad, cod_uca, subcuenta, fechacorte, min(total_tarjetas) AS total_tarjetas
  FROM (SELECT *, replace(replace(persona_natural, '.', ''), ',', '.')::DECIMAL(24,2) AS natural_value FROM card_report)
  WHERE subcuenta IS NOT NULL
  GROUP BY ALL
  HAVING greatest(count(DISTINCT natural_value), count(DISTINCT persona_juridica), count(DISTINCT total_tarjetas)) <= 1
)
SELECT codigoentidad, cod_uca, fechacorte,
       max(total_tarjetas) FILTER (subcuenta = 5) AS subcuenta_5,
       max(total_tarjetas) FILTER (subcuenta = 10) AS subcuenta_10,
       max(total_tarjetas) FILTER (subcuenta = 15) AS subcuenta_15,
       max(total_tarjetas) FILTER (subcuenta = 20) AS subcuenta_20,
       max(total_tarjetas) FILTER (subcuenta = 25) AS subcuenta_25,
       max(total_tarjetas) FILTER (subcuenta = 30) AS subcuenta_30,
       max(total_tarjetas) FILTER (subcuenta = 35) AS subcuenta_35,
       max(total_tarjetas) FILTER (subcuenta = 40) AS subcuenta_40,
       max(total_tarjetas) FILTER (subcuenta = 45) AS subcuenta_45,
       max(total_tarjetas) FILTER (subcuenta = 50) AS subcuenta_50,
       max(total_tarjetas) FILTER (subcuenta = 55) AS subcuenta_55,
       max(total_tarjetas) FILTER (subcuenta = 60) AS subcuenta_60,
       max(total_tarjetas) FILTER (subcuenta = 65) AS subcuenta_65,
       max(total_tarjetas) FILTER (subcuenta = 70) AS subcuenta_70,
       max(total_tarjetas) FILTER (subcuenta = 75) AS subcuenta_75,
       max(total_tarjetas) FILTER (subcuenta = 80) AS subcuenta_80,
       max(total_tarjetas) FILTER (subcuenta = 85) AS subcuenta_85,
       max(total_tarjetas) FILTER (subcuenta = 90) AS subcuenta_90,
       max(total_tarjetas) FILTER (subcuenta = 110) AS subcuenta_110,
       max(total_tarjetas) FILTER (subcuenta = 115) AS subcuenta_115
FROM lines
WHERE subcuenta IN (5, 10, 15, 20, 25, 30, 35, 40, 45, 50, 55, 60, 65, 70, 75, 80, 85, 90, 110, 115)
GROUP BY ALL
