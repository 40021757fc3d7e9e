"""Reusable DataFrame-in, DataFrame-out table operators."""
