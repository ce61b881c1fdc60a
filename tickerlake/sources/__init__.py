"""Readers: source tables, the stored catalog, per-type tables and callable providers."""
