"""Reusable DataFrame operators (DataFrame -> DataFrame)."""
