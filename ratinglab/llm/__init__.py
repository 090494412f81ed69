"""Preparation of training text: packing, encoding, fingerprints, scans, search and deduplication.

Every operator takes and returns DataFrames; nothing outside this subpackage depends on it.
"""
