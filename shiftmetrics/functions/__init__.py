"""Column expressions shared by every job. None of them starts a Python worker."""
