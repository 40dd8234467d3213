"""Readers and writers of the input tables and the adjacency file."""
