"""NumPy helpers that tasks run on one bounded block of rows, after Spark has partitioned the work."""
