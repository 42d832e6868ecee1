"""Reusable DataFrame operators: ordinals, exponential windows, frames, joins."""
