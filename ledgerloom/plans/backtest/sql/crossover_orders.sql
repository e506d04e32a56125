SELECT code, order_date, signal_date, side, order_price FROM ${crossover_signals} WHERE order_date IS NOT NULL
