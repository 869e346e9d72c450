"""Models trained on the logs: bot detection, segmentation, forecasting, routes and anomalies."""
