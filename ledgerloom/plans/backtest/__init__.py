"""Backtests of fair-value trading strategies: signals, trades, risk metrics and pool accounts."""
