"""Readers and writers for corpora, message topics, tables and saved state."""
