"""Readers that turn landed data into typed DataFrames."""
