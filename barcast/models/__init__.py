"""Fitting, storing, applying and evaluating return models."""
