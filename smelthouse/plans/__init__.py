"""DataFrame transformations that define the silver and gold tables."""
