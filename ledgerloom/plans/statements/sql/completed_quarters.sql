SELECT code, report_date, make_timestamp(epoch_us(max(first_answer)))::DATE AS completed_on
FROM (SELECT code, report_date, call_no, min(fetched_at) AS first_answer
      FROM ${valid_replies} WHERE call_no IN (1, 2, 3) GROUP BY ALL)
GROUP BY code, report_date
HAVING count(*) = 3
