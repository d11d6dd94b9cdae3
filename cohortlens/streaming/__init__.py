"""Maintaining the cohort while condition rows arrive as a stream."""
