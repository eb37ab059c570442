"""Readers for the input tables, saved queries and external databases."""
