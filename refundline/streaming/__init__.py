"""Structured Streaming jobs: claim inboxes and the claim queue."""
