"""Reusable DataFrame operators: keys, quality checks, modelling, reports, sessions, graphs."""
