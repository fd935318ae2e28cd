"""Readers and writers: landed tables, snapshot files, catalog documents, API payloads."""
