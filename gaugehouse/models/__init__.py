"""Models fitted to the readings: baselines, forecasts, fault risk and sensor groups."""
