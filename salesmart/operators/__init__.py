"""Reusable DataFrame operators: dedup, line totals, calendars, customers,
ranking, shares, graph components, fuzzy matching and sketches."""
