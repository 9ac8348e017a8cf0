"""DataFrame transformations. Each processes all tenants in a single query plan."""
