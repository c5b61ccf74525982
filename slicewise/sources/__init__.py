"""Readers, writers and shared storage utilities."""
