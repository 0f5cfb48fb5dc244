"""Shared corpus utilities: array kernels, skew-resistant grouping and bounded sampling."""
