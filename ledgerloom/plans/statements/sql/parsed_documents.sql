WITH sections AS (
    SELECT fetch_id, fetched_at, left(file_name, 9) AS code, coalesce(json_valid(body), false) AS is_json,
           json_extract(CASE WHEN json_valid(body) THEN body END, '$.financials.quarterly') AS section
    FROM statement_docs
), parsed AS (
    SELECT fetch_id, fetched_at, code,
           try_cast(CASE WHEN json_type(section) = 'OBJECT' THEN section END AS MAP(VARCHAR, VARCHAR[])) AS quarterly,
           CASE WHEN NOT is_json THEN 'not_json'
                WHEN quarterly IS NULL THEN 'no_quarterly'
                WHEN cardinality(quarterly) <= 2 OR NOT map_contains(quarterly, 'Fiscal Year') THEN 'no_items'
                ELSE 'usable' END AS status
    FROM sections
)
SELECT *, status = 'usable'
          AND row_number() OVER (PARTITION BY code, status ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS is_current
FROM parsed
