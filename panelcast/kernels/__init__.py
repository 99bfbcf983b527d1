"""NumPy kernels that run on executors, for computations that cannot be written as Spark expressions."""
