"""Tests for the shirepulse library."""
