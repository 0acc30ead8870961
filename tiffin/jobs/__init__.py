"""Batch jobs. Each commits its tables atomically and is safe to rerun after an interruption."""
