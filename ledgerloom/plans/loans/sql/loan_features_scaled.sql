SELECT cust_id, no_loan_types::DOUBLE AS no_loan_types, no_loan::DOUBLE AS no_loan,
       coalesce(COLUMNS('.*_to_loan'), 0) AS "\0",
       coalesce((COLUMNS('.*_(?:term|amt|rate)') - min(COLUMNS('.*_(?:term|amt|rate)')) OVER ())
                / nullif(max(COLUMNS('.*_(?:term|amt|rate)')) OVER ()
                         - min(COLUMNS('.*_(?:term|amt|rate)')) OVER (), 0),
                0) AS "\0"
FROM ${loan_customer_features}
