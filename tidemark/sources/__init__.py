"""Readers and writers: tables, cursors, CSV and JSON files, object stores, databases and web services."""
