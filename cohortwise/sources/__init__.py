"""Readers and writers for Parquet tables, bundle folders, the cohort CSV export and versioned tables."""
