-- Institutions, names and rows per cut-off.
SELECT fechacorte, CAST(count(DISTINCT codigoentidad) AS BIGINT) AS institutions,
       CAST(count(DISTINCT nombreentidad) AS BIGINT) AS names, CAST(count(*) AS BIGINT) AS rows
FROM card_report GROUP BY fechacorte
