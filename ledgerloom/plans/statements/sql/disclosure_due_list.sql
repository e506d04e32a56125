WITH disclosed AS (
    SELECT code, report_date, unnest([actual_disclosure_date, supplementary_disclosure_date]) AS written
    FROM disclosure_calendar
    WHERE code IN (SELECT code FROM stock)
), due AS (
    SELECT feed, try_cast(written AS DATE) + lag AS due_date, code, report_date
    FROM disclosed, (VALUES ('indicators', 0), ('statements', 5)) feeds(feed, lag)
    WHERE regexp_full_match(written, '\d{4}-\d{2}-\d{2}')
)
SELECT DISTINCT feed, due_date, code, report_date, strftime(report_date, '%m%d') AS period
FROM due
WHERE due_date > (SELECT max(bar_date) FROM daily_bars) AND due_date <= DATE '2014-09-02'
  AND report_date IN (make_date(year(due_date) - 1, 12, 31), make_date(year(due_date), 3, 31),
                      make_date(year(due_date), 6, 30), make_date(year(due_date), 9, 30))
