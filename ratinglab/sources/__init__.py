"""Readers for the rating tables and the raw text of delivered archives."""
