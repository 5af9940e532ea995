"""Operational monitoring of message topics and the shop's systems."""
