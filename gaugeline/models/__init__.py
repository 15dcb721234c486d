"""Models fitted to historical readings: thresholds, forecasts and sensor clusters."""
