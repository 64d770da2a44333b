"""Readers for the loan tables, uploaded CSV text, request bodies and form answers."""
