-- The monthly columns as lists; element t of `owed` is the balance that month t opens with.
SELECT account_id, label, loan_amount,
       [spend_1, spend_2, spend_3, spend_4, spend_5, spend_6, spend_7, spend_8, spend_9, spend_10, spend_11,
        spend_12] AS spend,
       [payment_1, payment_2, payment_3, payment_4, payment_5, payment_6, payment_7, payment_8, payment_9,
        payment_10, payment_11, payment_12] AS payment,
       [os_0, os_1, os_2, os_3, os_4, os_5, os_6, os_7, os_8, os_9, os_10, os_11] AS owed,
       [delq1_1, delq1_2, delq1_3, delq1_4, delq1_5, delq1_6, delq1_7, delq1_8, delq1_9, delq1_10, delq1_11,
        delq1_12] AS delq1,
       [delq2_1, delq2_2, delq2_3, delq2_4, delq2_5, delq2_6, delq2_7, delq2_8, delq2_9, delq2_10, delq2_11,
        delq2_12] AS delq2,
       [delq3_1, delq3_2, delq3_3, delq3_4, delq3_5, delq3_6, delq3_7, delq3_8, delq3_9, delq3_10, delq3_11,
        delq3_12] AS delq3,
       list_count(spend || payment || owed || [os_12]) + list_count(delq1 || delq2 || delq3) = 73 AS is_complete
FROM behaviour_accounts
