"""DataFrame operators: joins, vault loaders, quality checks, table upkeep."""
