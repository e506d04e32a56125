-- Each day of a series (price c, fair value f) beside the day before (pc, pf).
SELECT code, indicator, price_date, price, price_f AS c, fair_value AS f,
       lag(price_f) OVER series AS pc, lag(fair_value) OVER series AS pf, row_number() OVER series AS n
FROM ${adjusted_fair_values}
WINDOW series AS (PARTITION BY code, indicator ORDER BY price_date)
