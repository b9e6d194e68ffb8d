"""Silver and gold table definitions as DataFrame transformations, with no I/O."""
