"""Structured Streaming jobs that keep tables up to date as list rows and annotation files arrive."""
