"""Structured Streaming job lifecycle (run, stop and resume) and stateful operators."""
