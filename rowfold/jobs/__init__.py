"""Batch jobs that execute plans, write the results and validate the output."""
