"""Batch jobs that write to a warehouse. Each takes its run time as an argument."""
