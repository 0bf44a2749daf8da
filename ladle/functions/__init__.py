"""Shared column expressions and distributed building blocks."""
