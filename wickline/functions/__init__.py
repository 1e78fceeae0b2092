"""Column expressions for time bucketing, rounding, strict JSON extraction and candle measures."""
