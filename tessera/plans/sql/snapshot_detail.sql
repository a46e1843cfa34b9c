-- Fact rows at 2025-12-31 whose label contains 'cartera' (case-sensitive), with names.
SELECT r.nombreentidad AS nombre_entidad, u.nombre_uca, r.descripcion,
       CAST(replace(replace(r.persona_natural, '.', ''), ',', '.') AS DECIMAL(24,2)) AS persona_natural,
       r.persona_juridica, r.total_tarjetas AS valor, 20251231 AS id_fecha
FROM card_report r
JOIN (SELECT DISTINCT cod_uca, nombre_uca FROM card_report) u ON u.cod_uca = r.cod_uca
WHERE r.fechacorte = DATE '2025-12-31' AND contains(r.descripcion, 'cartera') AND r.nombreentidad IS NOT NULL
