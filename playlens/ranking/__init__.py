"""Rank unseen games based on lists of liked games."""
