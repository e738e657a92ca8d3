"""DataFrame transformations. Each processes all entities in a single query plan."""
