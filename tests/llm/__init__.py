"""Tests for the corpus operators. All names, addresses, numbers, credentials and insults in them are synthetic."""
