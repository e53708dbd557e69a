"""Column expressions and scalar helpers for formats that Spark cannot parse natively."""
