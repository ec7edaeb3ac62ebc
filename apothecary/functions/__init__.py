"""Shared column expressions and distributed ordering helpers."""
