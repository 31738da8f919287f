"""Streaming versions of the batch steps that produce the same tables."""
