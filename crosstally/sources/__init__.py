"""Utilities for reading input tables and publishing results."""
