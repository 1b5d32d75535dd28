"""Structured Streaming jobs. Each resumes from its checkpoint and safely handles batch replays."""
