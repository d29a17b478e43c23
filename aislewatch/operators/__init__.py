"""Core fleet analytics, implemented as DataFrame transformations."""
