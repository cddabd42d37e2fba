"""Test data builders and brute-force reference implementations."""
