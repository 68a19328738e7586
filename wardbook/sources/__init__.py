"""Readers and writers for source tables, databases, staging areas and managed tables."""
