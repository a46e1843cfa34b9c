-- Label dimension: distinct labels, NULL last, numbered in code-point order.
SELECT descripcion, CAST(row_number() OVER (ORDER BY descripcion ASC NULLS LAST) AS INTEGER) AS id_descripcion
FROM (SELECT DISTINCT descripcion FROM card_report)
