"""Models learned from the readings: load shapes, forecasts, anomalies and faults."""
