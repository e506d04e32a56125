SELECT item,
       count(*) AS n_values,
       count(*) FILTER (raw_value IS NULL) AS n_missing,
       count(*) FILTER (raw_value IN ('-', 'N/A', 'No Debt')) AS n_placeholder,
       count(number) AS n_numeric,
       count(*) FILTER (raw_value NOT IN ('-', 'N/A', 'No Debt') AND number IS NULL) AS n_rejected,
       count(*) FILTER (number = 0) AS n_zero
FROM ${document_cells}
WHERE is_current
GROUP BY item
