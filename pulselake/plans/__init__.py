"""DataFrame transformations that define the tables and reports."""
