"""Column expressions for calendars, frequencies, array arithmetic and tail probabilities."""
