"""Shared utilities for storage, commits, validation, and skew-safe joins and ranking."""
