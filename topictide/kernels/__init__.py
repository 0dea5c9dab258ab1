"""NumPy helpers that run inside tasks, on pieces whose size the operators have bounded."""
