"""Readers for the credit feed: stored tables, CSV files and whole-file text."""
