"""Column expressions used by the loaders and the star builds."""
