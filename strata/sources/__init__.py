"""Where data comes from and goes to: raw tables, delivered feed lines, CSV files, the warehouse."""
