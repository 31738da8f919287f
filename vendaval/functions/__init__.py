"""Column expressions for Brazilian text, dates, amounts and tax IDs.

All expressions use Spark built-in functions, so they run in generated code, never raise on invalid
values and do not depend on the session time zone or ANSI mode.
"""
