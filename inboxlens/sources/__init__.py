"""Readers for the exported tables and the stored JSON replies."""
