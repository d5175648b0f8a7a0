"""Column-level building blocks: spreadsheet cells, dates and money."""
