"""Lazy ``DataFrame -> DataFrame`` transformations that do not read, write or collect data."""
