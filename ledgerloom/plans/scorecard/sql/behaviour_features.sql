SELECT account_id, label, COLUMNS('delq|freq|increase')::INT, COLUMNS('(max|min|avg)_(urate|pay)')
FROM (
    PIVOT ${feature_values} ON feature IN (
        'max_delq_1m', 'max_delq_3m', 'max_delq_6m', 'max_delq_12m', 'm0_freq_1m', 'm0_freq_3m', 'm0_freq_6m',
        'm0_freq_12m', 'm1_freq_1m', 'm1_freq_3m', 'm1_freq_6m', 'm1_freq_12m', 'm2_freq_1m', 'm2_freq_3m',
        'm2_freq_6m', 'm2_freq_12m', 'increase_urate_3m', 'increase_urate_6m', 'increase_urate_12m', 'max_urate_1m',
        'max_urate_3m', 'max_urate_6m', 'max_urate_12m', 'avg_urate_1m', 'avg_urate_3m', 'avg_urate_6m',
        'avg_urate_12m', 'max_pay_1m', 'max_pay_3m', 'max_pay_6m', 'max_pay_12m', 'min_pay_1m', 'min_pay_3m',
        'min_pay_6m', 'min_pay_12m', 'avg_pay_1m', 'avg_pay_3m', 'avg_pay_6m', 'avg_pay_12m'
    ) USING max(x) GROUP BY account_id, label
)
