"""Readers and writers: landed tables, ticker-list files, partitioned layers and reports."""
