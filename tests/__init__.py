"""Tests for the wearmart library."""
