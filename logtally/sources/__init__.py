"""Readers for logs and stored tables, and shared scratch storage for intermediate results."""
