"""Classifier training, persistence and validation."""
