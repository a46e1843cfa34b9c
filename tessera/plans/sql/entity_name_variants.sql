-- Institution codes under several non-NULL names, each name's rows and date range.
WITH names AS (
    SELECT codigoentidad, nombreentidad, CAST(count(*) AS BIGINT) AS rows,
           min(fechacorte) AS first_cutoff, max(fechacorte) AS last_cutoff
    FROM card_report WHERE nombreentidad IS NOT NULL
    GROUP BY codigoentidad, nombreentidad
)
SELECT * FROM names
WHERE codigoentidad IN (SELECT codigoentidad FROM names GROUP BY codigoentidad HAVING count(*) >= 2)
