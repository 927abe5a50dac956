"""Column expressions for null-safe arithmetic, dates, ticker lists and technical indicators."""
