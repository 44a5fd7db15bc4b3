"""Fitted models: parameters, scoring and persistence."""
