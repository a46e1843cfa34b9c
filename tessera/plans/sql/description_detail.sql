-- Every fact row of one exact label, with institution and franchise names (inner joins).
SELECT r.nombreentidad AS nombre_entidad, u.nombre_uca, r.descripcion,
       CAST(replace(replace(r.persona_natural, '.', ''), ',', '.') AS DECIMAL(24,2)) AS persona_natural,
       r.persona_juridica, r.total_tarjetas AS valor
FROM card_report r
JOIN (SELECT DISTINCT cod_uca, nombre_uca FROM card_report) u ON u.cod_uca = r.cod_uca
WHERE r.descripcion = 'Saldo bruto de la cartera de tarjetas' AND r.nombreentidad IS NOT NULL
