"""Batch jobs that update stored tables or publish reports."""
