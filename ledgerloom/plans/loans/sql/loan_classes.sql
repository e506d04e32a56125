-- The class of every kept loan in every categorical column.
SELECT *, CASE WHEN feature IN ('repay_way', 'interest_payment', 'rural', 'credit_level')
               THEN try_cast(class_value AS INT) END AS number
FROM (SELECT cust_id, unnest(range(7)) AS feature_no,
             unnest(['business_type_code', 'repay_way', 'interest_payment', 'rural', 'external_ind', 'credit_level',
                     'gender']) AS feature,
             unnest([business_type_code, repay_way::TEXT, interest_payment::TEXT, rural::TEXT, external_ind,
                     credit_level::TEXT, gender]) AS class_value
      FROM ${loan_csv_ingest})
WHERE cust_id IS NOT NULL AND class_value IS NOT NULL
