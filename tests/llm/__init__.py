"""Tests for the corpus operators. All texts, notices and credentials generated here are synthetic."""
