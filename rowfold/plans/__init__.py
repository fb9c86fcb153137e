"""DataFrame transformations for the order migration. None of them modifies a table."""
