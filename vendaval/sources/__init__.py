"""Readers and writers for CSV files, the paginated API, stored tables, databases and reports."""
