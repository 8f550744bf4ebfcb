"""Readers for the stored tables and the raw import formats."""
