-- One row per reported line whose rows do not contradict each other.
SELECT min(tipoentidad) AS tipoentidad, codigoentidad, min(nombreentidad) AS nombreentidad, fechacorte, cod_uca,
       min(nombre_uca) AS nombre_uca, subcuenta, min(descripcion) AS descripcion,
       min(natural_value) AS persona_natural, min(persona_juridica) AS persona_juridica, min(total_tarjetas) AS total_tarjetas
FROM (SELECT *, CAST(replace(replace(persona_natural, '.', ''), ',', '.') AS DECIMAL(24,2)) AS natural_value FROM card_report)
WHERE subcuenta IS NOT NULL
GROUP BY codigoentidad, cod_uca, subcuenta, fechacorte
HAVING count(DISTINCT natural_value) <= 1 AND count(DISTINCT persona_juridica) <= 1 AND count(DISTINCT total_tarjetas) <= 1
