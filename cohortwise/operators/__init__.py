"""Analyses implemented as DataFrame transformations, independent of table storage."""
