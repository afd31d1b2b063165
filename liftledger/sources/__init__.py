"""Readers and writers for event tables, persisted tables and CSV directories."""
