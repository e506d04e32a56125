SELECT completed_on AS load_date, count(*) AS row_count, count(*) * 39 AS size, 'update succeeded' AS state
FROM ${completed_quarters}
GROUP BY completed_on
