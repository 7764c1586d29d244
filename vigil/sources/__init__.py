"""Readers for stored tables, broker messages (batch, file stream or Kafka) and files."""
