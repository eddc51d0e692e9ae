"""Readers for the raw topic, the event table and the configuration tables."""
