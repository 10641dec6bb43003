"""Typed reads of lake tables and decoding of landed JSON payloads."""
