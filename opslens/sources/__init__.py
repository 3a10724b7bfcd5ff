"""Readers for log files, storage listings and stored tables."""
