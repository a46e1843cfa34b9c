-- Lines of the date dimension's CSV file: the header, then one line per date.
WITH d AS (SELECT DISTINCT fechacorte AS fecha_corte FROM card_report WHERE fechacorte IS NOT NULL),
dim AS (
    SELECT
        CAST(strftime(fecha_corte, '%Y%m%d') AS INTEGER) AS id_fecha,
        fecha_corte,
        day(fecha_corte) AS dia_num,
        month(fecha_corte) AS mes_num,
        year(fecha_corte) AS anio,
        (['domingo', 'lunes', 'martes', 'miércoles', 'jueves', 'viernes', 'sábado'])[dayofweek(fecha_corte) + 1] AS dia_name,
        (['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre', 'octubre', 'noviembre', 'diciembre'])[month(fecha_corte)] AS mes_name,
        day(fecha_corte) = max(day(fecha_corte)) OVER (PARTITION BY year(fecha_corte), month(fecha_corte)) AS final_mes
    FROM d
)
SELECT 'id_fecha,fecha_corte,dia_num,mes_num,anio,dia_name,mes_name,final_mes' AS line
UNION ALL
SELECT concat_ws(',', id_fecha, strftime(fecha_corte, '%Y-%m-%d'), dia_num, mes_num, anio, dia_name, mes_name,
                 CASE WHEN final_mes THEN 'true' ELSE 'false' END)
FROM dim
