"""Structured Streaming versions of the refresh and its audits."""
