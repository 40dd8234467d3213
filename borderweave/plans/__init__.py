"""Whole jobs built from the operators, and the lazily derived tables they share."""
