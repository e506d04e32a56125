SELECT code, signal_date, side, close_price, fair_value FROM ${crossover_signals}
