"""Readers and writers: stored tables, CSV text, JDBC databases."""
