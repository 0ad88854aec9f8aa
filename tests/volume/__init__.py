"""Tests for the shuffle and write volume of the jobs."""
