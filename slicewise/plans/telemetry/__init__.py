"""Gameplay telemetry: enrichment, sorting, sharding and regional summaries."""
