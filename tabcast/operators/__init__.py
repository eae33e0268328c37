"""DataFrame transformations that take their columns as parameters.

Missing values must be represented as null. ``sources.tables.read_table`` guarantees this; use
``sources.tables.nans_to_null`` to normalize any other DataFrame. Rows with a null grouping key
are excluded from all groups.
"""
