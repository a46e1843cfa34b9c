-- Distinct cut-off dates.
SELECT DISTINCT fechacorte FROM card_report
