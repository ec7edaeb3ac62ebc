"""Reusable relational building blocks: roll-ups, integrity checks, basket mining, sketches."""
