"""Ingestion of published files into record tables: landing, extraction, parsing and table updates."""
