"""Batch jobs that compose sources and operators and persist the results."""
