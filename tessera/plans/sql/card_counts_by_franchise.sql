-- Active cards (code 5) per franchise code and cut-off.
SELECT cod_uca, fechacorte, CAST(sum(total_tarjetas) AS DECIMAL(38,2)) AS active_cards
FROM card_report WHERE subcuenta = 5 GROUP BY cod_uca, fechacorte
