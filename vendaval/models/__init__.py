"""Lightweight statistical models of sales data.

Spark aggregates the fact table and applies the fitted values to every row. Models are only ever
fitted in memory on fixed-size aggregates, such as one count per calendar day.
"""
