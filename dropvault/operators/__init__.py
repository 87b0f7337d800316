"""Reusable, skew-resistant DataFrame transformations: a hot key never overloads a single task."""
