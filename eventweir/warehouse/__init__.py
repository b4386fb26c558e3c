"""Storage layer: Parquet tables, their schema catalog, and scratch space for intermediate results."""
