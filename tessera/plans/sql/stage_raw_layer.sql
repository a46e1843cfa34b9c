-- The raw layer is the report, untouched.
SELECT * FROM card_report
