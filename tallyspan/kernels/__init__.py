"""NumPy kernels that run inside a task on one or two size-limited blocks of points."""
