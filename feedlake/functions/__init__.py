"""Reusable Column expressions and row-picking helpers."""
