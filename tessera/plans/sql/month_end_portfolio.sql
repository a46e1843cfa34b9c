-- Each institution's portfolio at every month's latest observed cut-off.
WITH d AS (SELECT DISTINCT fechacorte FROM card_report WHERE fechacorte IS NOT NULL),
closing AS (
    SELECT fechacorte FROM d
    WHERE day(fechacorte) = (SELECT max(day(x.fechacorte)) FROM d x
                             WHERE year(x.fechacorte) = year(d.fechacorte) AND month(x.fechacorte) = month(d.fechacorte))
)
SELECT nombreentidad AS nombre_entidad, CAST(year(fechacorte) AS INTEGER) AS anio, CAST(month(fechacorte) AS INTEGER) AS mes_num,
       CAST(sum(total_tarjetas) AS DECIMAL(38,2)) AS portfolio
FROM card_report
WHERE fechacorte IN (SELECT fechacorte FROM closing)
  AND subcuenta IN (SELECT subcuenta FROM risk_roles WHERE rol = 'cartera')
GROUP BY nombreentidad, year(fechacorte), month(fechacorte)
