"""Readers for the shop's source tables and fault-tolerant writers for results."""
