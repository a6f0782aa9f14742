"""Column expressions: cleaning rules, dates, money and dashboard measures."""
