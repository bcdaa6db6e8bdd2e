"""DataFrame-to-DataFrame transformations. Nothing in this package publishes a table."""
