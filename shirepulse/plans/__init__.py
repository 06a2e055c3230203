"""Batch jobs that chain sources, operators and storage. Each is safe to rerun after an interruption."""
