"""Data sources and sinks for tables and documents."""
