"""Readers and storage helpers: tables, text files, year ranges, zip archives."""
