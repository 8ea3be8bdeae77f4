"""Structured Streaming jobs that incrementally update stored tables.

Meter rows can arrive weeks late and must still be counted, so no job uses a watermark. Without
one, Spark's state store could never evict past hours. Jobs whose state grows over time therefore
keep it in their stored tables, and each micro-batch reads only the affected period partitions.

Every ``start_*`` function returns the running query. Without a trigger ``interval`` such as
``"5 minutes"``, the query processes all available input and stops; restarting it resumes from the
checkpoint. Each job requires its own store.
"""
