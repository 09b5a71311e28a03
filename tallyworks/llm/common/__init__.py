"""Shared corpus utilities: vectorized tasks, word splitting, hashing and connected components."""
