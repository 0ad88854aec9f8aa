"""Tests for the policymart package."""
