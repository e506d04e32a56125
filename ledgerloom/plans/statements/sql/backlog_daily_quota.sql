-- An entry is served on its due date or on the day after the entry 200 places ahead of it, whichever is later.
WITH RECURSIVE queue AS (
    SELECT * EXCLUDE (feed), row_number() OVER (PARTITION BY period ORDER BY due_date, code, report_date) AS place
    FROM ${disclosure_due_list} WHERE feed = 'indicators'
), served AS (
    SELECT *, due_date AS served_date FROM queue WHERE place <= 200
    UNION ALL
    SELECT q.*, greatest(q.due_date, s.served_date + 1)
    FROM served s JOIN queue q ON q.period = s.period AND q.place = s.place + 200
)
SELECT due_date, code, report_date, period, served_date,
       row_number() OVER (PARTITION BY period, served_date ORDER BY place)::INT AS slot,
       (served_date - due_date)::INT AS wait_days
FROM served
