"""Bank loan export pipeline: data cleaning, customer feature engineering and customer segmentation."""
