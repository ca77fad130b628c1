"""Readers and writers: exported cloud entries, pod log text, pod specs, lookups, stored tables."""
