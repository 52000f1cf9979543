"""Preparation of training text: deduplication, scans, filters, mixing and packing."""
