-- Date dimension of observed cut-offs with Spanish names and the month's-last-day flag.
WITH d AS (SELECT DISTINCT fechacorte AS fecha_corte FROM card_report WHERE fechacorte IS NOT NULL)
SELECT
    CAST(strftime(fecha_corte, '%Y%m%d') AS INTEGER) AS id_fecha,
    fecha_corte,
    CAST(day(fecha_corte) AS INTEGER) AS dia_num,
    CAST(month(fecha_corte) AS INTEGER) AS mes_num,
    CAST(year(fecha_corte) AS INTEGER) AS anio,
    (['domingo', 'lunes', 'martes', 'miércoles', 'jueves', 'viernes', 'sábado'])[dayofweek(fecha_corte) + 1] AS dia_name,
    (['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre', 'octubre', 'noviembre', 'diciembre'])[month(fecha_corte)] AS mes_name,
    day(fecha_corte) = max(day(fecha_corte)) OVER (PARTITION BY year(fecha_corte), month(fecha_corte)) AS final_mes
FROM d
