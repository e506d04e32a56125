WITH latest AS (
    SELECT * FROM ${valid_replies}
    WHERE call_no IN (1, 2, 3)
      AND (fetched_at < TIMESTAMPTZ '2014-05-01 00:00:00+00' OR report_date = DATE '2014-03-31')
    QUALIFY row_number() OVER (PARTITION BY code, report_date, call_no ORDER BY fetched_at DESC, fetch_id DESC) = 1
), numbers AS (
    SELECT *, CASE WHEN regexp_full_match(written, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(written AS DOUBLE)) THEN try_cast(written AS DOUBLE) END AS number
    FROM (SELECT code, report_date, call_no, unnest(indicators) AS name, unnest(vals) AS written FROM latest)
)
SELECT code, report_date,
       max(number) FILTER (name = 'BPS') AS bps,
       max(number) FILTER (name = 'BALANCESTATEMENT_74') AS total_assets,
       max(number) FILTER (name = 'EPSTTM') AS eps_ttm,
       max(number) FILTER (name = 'ROETTM') / 100 AS roe_ttm,
       max(number) FILTER (name = 'CFOTTM') AS cfo_ttm,
       CASE WHEN report_date = DATE '2014-03-31' THEN 2 ELSE 1 END AS load_no
FROM numbers
GROUP BY code, report_date
HAVING count(DISTINCT call_no) = 3
