"""Column expressions for timestamps, payloads, locations, distances and hashes."""
