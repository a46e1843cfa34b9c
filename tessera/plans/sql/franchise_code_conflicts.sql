-- Franchise codes with several names (NULL counts), each pair's rows.
WITH pairs AS (
    SELECT cod_uca, nombre_uca, CAST(count(*) AS BIGINT) AS rows FROM card_report GROUP BY cod_uca, nombre_uca
)
SELECT * FROM pairs
WHERE cod_uca IN (SELECT cod_uca FROM pairs GROUP BY cod_uca HAVING count(*) >= 2)
