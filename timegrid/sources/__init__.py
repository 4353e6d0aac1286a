"""Readers for tables, landing zone files and JSON responses from the price API."""
