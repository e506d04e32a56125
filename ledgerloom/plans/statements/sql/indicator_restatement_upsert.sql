WITH cells AS (
    SELECT code, report_date, fetched_at, fetch_id, unnest(indicators) AS indicator, unnest(vals) AS raw_value
    FROM ${valid_replies}
), first_load AS (
    SELECT * FROM cells WHERE fetched_at < TIMESTAMPTZ '2014-05-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY code, report_date, indicator ORDER BY fetched_at DESC, fetch_id DESC) = 1
), merged AS (
    SELECT * FROM cells WHERE indicator IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code, report_date, indicator ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT code, report_date, indicator, m.raw_value, f.raw_value AS old_value,
       CASE WHEN f.fetch_id IS NULL THEN 'inserted'
            WHEN m.raw_value IS DISTINCT FROM f.raw_value THEN 'updated' ELSE 'kept' END AS action
FROM merged m LEFT JOIN first_load f USING (code, report_date, indicator)
