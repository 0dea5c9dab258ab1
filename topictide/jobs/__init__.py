"""File-based batch jobs. All jobs are safe to rerun."""
