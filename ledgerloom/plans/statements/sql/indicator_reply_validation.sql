SELECT DISTINCT fetch_id, code, report_date, call_no,
       CASE WHEN error_code <> 0 THEN 'vendor_error'
            WHEN coalesce(len(indicators), 0) = 0 OR coalesce(len(vals), 0) = 0 THEN 'empty'
            ELSE 'length_mismatch' END AS reason,
       EXISTS (SELECT 1 FROM ${valid_replies} v
               WHERE v.code = r.code AND v.report_date = r.report_date AND v.call_no = r.call_no
                 AND (v.fetched_at, v.fetch_id) > (r.fetched_at, r.fetch_id)) AS recovered
FROM indicator_vectors r
WHERE fetch_id NOT IN (SELECT fetch_id FROM ${valid_replies})
