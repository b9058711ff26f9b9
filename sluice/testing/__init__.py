"""Helpers for checking jobs: run DuckDB SQL over the same Parquet tables and compare
results as multisets with a float tolerance."""
