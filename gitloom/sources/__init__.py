"""Readers for git object tables, indexer state tables and working trees."""
