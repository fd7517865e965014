"""Column expressions shared by the jobs: payload decoding, JSON, time zones, codes."""
