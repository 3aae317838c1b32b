"""Table storage: shared scratch space, atomic publishing and SQL catalog registration."""
