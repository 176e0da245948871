"""Text preprocessing for language model training: archiving, extraction, filtering, deduplication and packing.

Nothing else in playlens imports this subpackage.
"""
