"""Zero-configuration profiling of any table: column type inference, statistics and insights."""
