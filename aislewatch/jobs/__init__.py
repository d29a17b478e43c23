"""Runnable jobs: each reads from given locations, applies operators and writes its results."""
