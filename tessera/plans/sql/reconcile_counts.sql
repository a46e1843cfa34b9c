-- Fact and raw row counts; the fact has one row per report row.
SELECT CAST(count(*) AS BIGINT) AS total_registros, 'ANALISIS (Tabla Hechos)' AS origen_datos FROM card_report
UNION ALL
SELECT CAST(count(*) AS BIGINT), 'ORIGINAL (Tabla Cruda)' FROM card_report
