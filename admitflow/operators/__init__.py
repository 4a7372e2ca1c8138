"""Reusable relational steps that work on any DataFrame."""
