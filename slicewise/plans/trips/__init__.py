"""Loading and exploring trip records."""
