"""Readers and writers for Kafka, file-based logs, landed CSV folders and stored tables."""
