"""Loaders that stage raw inputs into typed tables and quarantine what they refuse."""
