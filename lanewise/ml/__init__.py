"""Models fitted to readings: regressions, speed forecasting, road clustering and traffic baselines."""
