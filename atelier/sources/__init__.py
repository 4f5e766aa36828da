"""Readers for base tables and landing folders."""
