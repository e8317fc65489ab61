"""Tests for the library. All messages, names and malformed lines that they build are synthetic."""
