"""Cleaning, exploratory analysis, splitting and batching of labelled measurements."""
