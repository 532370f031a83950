"""Health reports for the quote feed, the data lake zones and the warehouse."""
