"""Structured Streaming jobs.

Each job takes streaming DataFrames and returns writers that are ready to start, so the caller
chooses the trigger: `runner.start` runs them indefinitely, while `runner.run_available_now` stops
after processing the available input. Late-arriving changes must always be applied, so no job sets
a watermark that would drop them.
"""
