"""Readers and writers for observation tables and landed CSV files."""
