"""Entity resolution for customers with multiple ids, which deduplication by id cannot detect."""
