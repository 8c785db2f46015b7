"""Reusable relational operators built from DataFrame and SQL primitives."""
