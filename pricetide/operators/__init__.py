"""Domain-agnostic DataFrame operators. None collects all rows of a hot key in a single task."""
