-- Days of the month on which cut-offs fall.
SELECT DISTINCT CAST(day(fechacorte) AS INTEGER) AS dia_num FROM card_report WHERE fechacorte IS NOT NULL
