"""Classifier training and hyperparameter tuning on labelled measurements."""
