"""Models for imputation, forecasting and anomaly detection on weather readings."""
