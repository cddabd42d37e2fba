"""Readers for Parquet tables, folder trees and binary list files."""
