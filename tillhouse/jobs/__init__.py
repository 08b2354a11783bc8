"""Batch jobs that write to a warehouse. Each can be interrupted at any point and safely rerun.

The predefined queries at the end of each module take ``(spark, data_dir)`` and run a job in a sandbox warehouse seeded
with the tables in that directory.
"""
