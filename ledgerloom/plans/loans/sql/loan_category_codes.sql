SELECT feature, class_value,
       (row_number() OVER (PARTITION BY feature ORDER BY number, class_value) - 1)::INT AS class_index,
       count(*) AS loans
FROM ${loan_classes}
GROUP BY feature, class_value, number
