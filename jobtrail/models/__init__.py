"""Models trained on the records: forecasting, log template mining, clustering and anomaly scoring."""
