"""Relational operators over the freight tables."""
