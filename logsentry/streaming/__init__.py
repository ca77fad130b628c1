"""Structured Streaming versions of the rollup, detection and alerting stages."""
