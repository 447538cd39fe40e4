"""Continuous team statistics over landing player lines."""
