"""Fraud detection for card payments with anonymised features."""
