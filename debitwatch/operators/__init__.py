"""Skew-tolerant DataFrame transformations for loading, ordering and linking rows."""
