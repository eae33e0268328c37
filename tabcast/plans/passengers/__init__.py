"""Explore the passenger datasets and predict survival."""
