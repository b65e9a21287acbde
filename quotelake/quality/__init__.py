"""Data quality checks on the lake's inputs: pollers, stored envelopes and provider ticks."""
