"""Data sources and sinks: stored tables, the message feed, output tables and exports."""
