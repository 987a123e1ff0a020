"""Column expressions: phone numbers, signalling times and early-event text."""
