-- Institution dimension: distinct names, NULL last, numbered in code-point order.
SELECT nombre_entidad, CAST(row_number() OVER (ORDER BY nombre_entidad ASC NULLS LAST) AS INTEGER) AS id_nombre_entidad
FROM (SELECT DISTINCT nombreentidad AS nombre_entidad FROM card_report)
