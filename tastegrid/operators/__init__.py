"""DataFrame transformations, independent of input paths and table names."""
