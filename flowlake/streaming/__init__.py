"""Structured Streaming jobs. Each checkpoints its progress and resumes from it on restart."""
