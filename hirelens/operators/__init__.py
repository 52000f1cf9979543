"""Analyses over the cleaned applications relation and its history."""
