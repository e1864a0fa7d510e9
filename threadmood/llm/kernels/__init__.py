"""NumPy kernels that run inside Spark tasks on size-bounded batches of data."""
