"""DataFrame transformations, with one module per topic."""
