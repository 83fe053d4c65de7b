"""Readers and writers: warehouse tables, landed JSON readings, staged CSV files."""
