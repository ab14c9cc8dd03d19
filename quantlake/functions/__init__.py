"""Column expressions shared by the plans: labels, dates, numbers, rules."""
