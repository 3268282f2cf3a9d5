"""DataFrame-to-DataFrame transformations. They take no paths and write only scratch data."""
