-- Distinct code and label pairs.
SELECT DISTINCT subcuenta, descripcion FROM card_report
