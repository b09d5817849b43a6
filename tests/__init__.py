"""Tests for the tradelens package."""
