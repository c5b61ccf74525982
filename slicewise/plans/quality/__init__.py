"""Integrity checks and quality gates for trip slices, plus fault injection to verify that they detect bad data."""
