"""Readers of tables and landed text files, and committed writers."""
