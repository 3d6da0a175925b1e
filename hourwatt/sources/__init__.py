"""Readers for feeds, yearly files and the record service, plus job output tables."""
