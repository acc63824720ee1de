"""Reusable column expressions: raw string parsers and shared business measures."""
