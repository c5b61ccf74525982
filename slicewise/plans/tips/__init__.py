"""Tip model lifecycle: feature engineering, training, monitoring, promotion and scoring."""
