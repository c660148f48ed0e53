"""Operators that run Python on executors: Arrow batches processed with NumPy."""
