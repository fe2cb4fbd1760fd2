"""DataFrame transformations. None of them reads or writes a persistent table."""
