"""Models trained on the fact table: forecasting, imputation, habitat clustering and plausibility scoring."""
