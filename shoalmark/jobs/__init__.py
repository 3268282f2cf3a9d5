"""Batch jobs that apply operators and write the results to a lake. Every job is safe to rerun."""
