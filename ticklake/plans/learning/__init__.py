"""Clustering, regression, forecasting and anomaly detection."""
