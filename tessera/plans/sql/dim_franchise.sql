-- Franchise dimension: distinct code and name pairs.
SELECT DISTINCT cod_uca, nombre_uca FROM card_report
