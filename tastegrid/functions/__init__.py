"""Column expressions, and the few NumPy routines that run on Arrow batches inside tasks."""
