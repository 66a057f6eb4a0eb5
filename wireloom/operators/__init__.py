"""DataFrame transformations, from raw lines to records, sessions, vectors and samples."""
