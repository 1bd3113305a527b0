"""Readers and writers: landed record tables, snapshots, CSV files, tables of changes."""
