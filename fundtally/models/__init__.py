"""Statistical models for break prediction, price imputation, style clustering and anomaly detection."""
