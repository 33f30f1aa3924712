"""Statistical models of test results: adjusted comparisons, predictions and forecasts."""
