"""Schema, storage and load logic for the ten-table dimensional warehouse."""
