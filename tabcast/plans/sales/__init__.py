"""Validate, clean and report on a retail chain's daily sales."""
