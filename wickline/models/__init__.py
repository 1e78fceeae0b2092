"""Models trained on trades and candles."""
