"""Reusable DataFrame-to-DataFrame operators for temporal warehouse models."""
