"""Readers: topics, databases, workbooks and generated rows."""
