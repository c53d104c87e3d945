"""Readers for landed tables, quote responses and the response archive."""
