"""Readers for the intake tables and file trees, and the sinks that store results."""
