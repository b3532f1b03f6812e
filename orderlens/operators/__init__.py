"""Reusable relational building blocks."""

__all__ = [
]
