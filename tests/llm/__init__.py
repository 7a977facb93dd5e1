"""Tests for the corpus operators. All texts they generate are synthetic."""
