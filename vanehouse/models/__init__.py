"""Models trained on historical data: corrections, probabilities, clusters and anomalies."""
