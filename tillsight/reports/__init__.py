"""Transformations that build the sales report tables."""
