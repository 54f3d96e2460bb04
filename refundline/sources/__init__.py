"""Readers for stored tables and inbound feeds."""
