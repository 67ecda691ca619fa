"""Tests for the forgepulse library."""
