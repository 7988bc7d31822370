"""Readers and writers: landed tables, CSV, JSON quality reports, JDBC queries."""
