-- Runs of reporting months that an institution missed after its first report.
WITH m AS (
    SELECT mes, row_number() OVER (ORDER BY mes) AS n FROM (SELECT DISTINCT date_trunc('month', fechacorte) AS mes FROM card_report)
), e AS (
    SELECT codigoentidad, n, min(fechacorte) AS first_cutoff, max(fechacorte) AS last_cutoff
    FROM card_report JOIN m ON date_trunc('month', fechacorte) = mes
    GROUP BY codigoentidad, n
), g AS (
    SELECT codigoentidad, last_cutoff AS last_report, lead(first_cutoff) OVER w AS next_report,
           CAST(coalesce(lead(n) OVER w, (SELECT max(n) + 1 FROM m)) - n - 1 AS INTEGER) AS missing_months
    FROM e WINDOW w AS (PARTITION BY codigoentidad ORDER BY n)
)
SELECT * FROM g WHERE missing_months > 0
