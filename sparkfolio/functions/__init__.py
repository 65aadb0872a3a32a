"""Column functions: rounding, percentages, dates and text."""
