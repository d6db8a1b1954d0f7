-- Every number between a series' lowest and highest, counted one by one.
WITH used AS (
    SELECT upper(trim(source)) AS source, upper(trim(series)) AS series, number, count(*) AS invoices
    FROM issued_invoices GROUP BY ALL
), every AS (
    SELECT source, series, unnest(generate_series(min(number), max(number))) AS number FROM used GROUP BY source, series
), judged AS (
    SELECT e.source, e.series, e.number, coalesce(u.invoices, 0) AS invoices,
           CASE WHEN u.invoices IS NULL THEN 'missing' WHEN u.invoices > 1 THEN 'repeated' ELSE 'fine' END AS state
    FROM every e LEFT JOIN used u USING (source, series, number)
), runs AS (
    SELECT *, number - row_number() OVER (PARTITION BY source, series, state ORDER BY number) AS run FROM judged
)
SELECT source, series, state, min(number) AS first_number, max(number) AS last_number,
       count(*) AS numbers, CAST(sum(invoices) AS BIGINT) AS invoices
FROM runs WHERE state <> 'fine' GROUP BY source, series, state, run
