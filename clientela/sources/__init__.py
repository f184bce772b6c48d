"""Readers with explicit schemas, the versioned target store and folder listing."""
