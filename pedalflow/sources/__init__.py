"""Inputs: raw sources and records, and landing folders of CSV and ZIP files."""
