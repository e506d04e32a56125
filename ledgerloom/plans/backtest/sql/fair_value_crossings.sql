SELECT code, indicator, price_date,
       CASE WHEN pc > 0 AND pc <= pf AND c > f THEN 'up' WHEN pc >= pf AND c < f THEN 'down' END AS direction,
       pc <> pf AS is_strict, c AS price_f, f AS fair_value
FROM ${price_steps}
WHERE direction IS NOT NULL
