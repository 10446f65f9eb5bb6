"""Structured Streaming jobs over broker topics (Kafka, or captured topic files
with the same columns)."""
