"""Readers for raw data and delivered files, and table writers."""
