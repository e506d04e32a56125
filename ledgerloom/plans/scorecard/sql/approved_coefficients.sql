SELECT feature, coef::DOUBLE AS coef
FROM (VALUES ('max_delq_3m', -0.804901), ('avg_pay_3m', -0.420981), ('increase_urate_6m', -1.401236),
             ('avg_urate_1m', -0.665617), ('m2_freq_3m', -0.680432), ('m1_freq_6m', -0.060098),
             ('max_delq_1m', -0.064856), ('avg_pay_6m', -0.121531), ('avg_urate_3m', -0.306087),
             ('avg_urate_6m', -0.713439), ('max_urate_6m', -0.403431), ('m1_freq_12m', -0.105167)
     ) model(feature, coef)
