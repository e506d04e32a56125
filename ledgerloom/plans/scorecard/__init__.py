"""Behavioural credit scorecard: features from twelve months of account history, model training and scoring."""
