"""Readers that load input tables, landing files and raw JSON as typed DataFrames."""
