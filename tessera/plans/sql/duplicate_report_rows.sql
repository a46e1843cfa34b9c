-- Report keys with two or more rows, their copies and distinct whole-row versions.
WITH versions AS (
    SELECT tipoentidad, codigoentidad, nombreentidad, fechacorte, cod_uca, nombre_uca, subcuenta,
           descripcion, persona_natural, persona_juridica, total_tarjetas, count(*) AS n
    FROM card_report
    GROUP BY ALL
)
SELECT codigoentidad, cod_uca, subcuenta, fechacorte,
       CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions
FROM versions
GROUP BY codigoentidad, cod_uca, subcuenta, fechacorte
HAVING sum(n) >= 2
