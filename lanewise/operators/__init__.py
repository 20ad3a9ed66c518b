"""DataFrame transformations. Missing numeric values must be null, as the sources provide them."""
