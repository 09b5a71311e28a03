"""Algorithms and file formats that tasks apply to bounded chunks of the corpus."""
