WITH grid AS (
    SELECT *
    FROM (SELECT DISTINCT cust_id FROM ${loan_classes})
    CROSS JOIN (SELECT DISTINCT feature_no, feature, class_value, number FROM ${loan_classes})
    LEFT JOIN (SELECT DISTINCT cust_id, feature, class_value, 1 AS flag FROM ${loan_classes})
        USING (cust_id, feature, class_value)
)
SELECT cust_id, list(coalesce(flag, 0) ORDER BY feature_no, number, class_value) AS flags,
       list(feature || '_' || class_value ORDER BY feature_no, number, class_value) FILTER (flag = 1) AS hot_columns
FROM grid
GROUP BY cust_id
