"""Structured Streaming jobs over landed files; each resumes from its checkpoint."""
