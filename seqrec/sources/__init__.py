"""Readers and writers for the recommendation tables, with explicit schemas."""
