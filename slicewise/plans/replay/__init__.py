"""Demand replay: recommendations per zone and tick, and tick closing with late, missing or duplicate reports."""
