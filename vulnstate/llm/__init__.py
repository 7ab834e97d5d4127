"""Preparing web text for language-model training: filters, duplicates, archives and packing."""
