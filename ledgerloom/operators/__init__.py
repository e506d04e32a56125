"""Reusable, table-agnostic DataFrame operators."""
