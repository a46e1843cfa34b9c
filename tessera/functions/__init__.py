"""Column expressions: number and date conversions, metric classification, measures."""
