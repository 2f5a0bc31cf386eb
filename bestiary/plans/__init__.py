"""DataFrame-to-DataFrame transformations for the catalogue. None of them modifies a table."""
