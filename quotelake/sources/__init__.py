"""Readers and writers. Paths can be any URI supported by the session's Hadoop file systems."""
