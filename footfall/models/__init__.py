"""Models trained on traffic data: clustering, classification, forecasting, recommendation and anomaly detection."""
