"""Synthetic tables, brute-force reference implementations and assertion helpers shared by the tests."""
