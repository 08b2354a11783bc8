"""The shop's data models, business rules and reports, implemented as DataFrame transformations.

Most modules end with query entry points that take ``(spark, data_dir)`` and run a plan on the tables in that directory.
"""
