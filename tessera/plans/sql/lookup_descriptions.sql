-- Label dimension rows of three exact labels.
WITH dim AS (
    SELECT descripcion, CAST(row_number() OVER (ORDER BY descripcion ASC NULLS LAST) AS INTEGER) AS id_descripcion
    FROM (SELECT DISTINCT descripcion FROM card_report)
)
SELECT * FROM dim WHERE descripcion IN (
    'Saldo bruto de la cartera de tarjetas', 'Intereses moratorios causados', 'Cartera castigada: capital')
