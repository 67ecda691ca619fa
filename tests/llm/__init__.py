"""Tests for the corpus operators. All texts, people and numbers in them are fictitious."""
