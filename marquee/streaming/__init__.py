"""The feed ingests and the synopsis valuation as Structured Streaming jobs."""
