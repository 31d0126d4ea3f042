"""Test suite for porchlight."""
