WITH days AS (
    SELECT mark + unnest(range(1, DATE '2014-09-02' - mark + 1))::INT AS due_date
    FROM (SELECT max(bar_date) AS mark FROM daily_bars)
), periods AS (
    SELECT due_date, (date_trunc('year', due_date) + to_months(months) - INTERVAL 1 DAY)::DATE AS report_date
    FROM days, unnest([0, 3, 6, 9]) quarters(months)
)
SELECT due_date, report_date,
       count(*) FILTER (feed = 'indicators') AS indicators_due, count(*) FILTER (feed = 'statements') AS statements_due
FROM periods LEFT JOIN ${disclosure_due_list} USING (due_date, report_date)
GROUP BY due_date, report_date
