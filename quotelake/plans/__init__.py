"""Idempotent batch jobs that write and maintain the lake's tables."""
