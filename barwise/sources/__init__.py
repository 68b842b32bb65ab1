"""Readers for the landed tables and the landed CSV lines."""
