"""General-purpose DataFrame operators missing from Spark. They tolerate skew: no key's rows must fit in one task."""
