"""Column expressions. Each row-level rule is defined here once and shared by batch and streaming jobs."""
