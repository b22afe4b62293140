"""Tests for the gradeworks library."""
