"""Data sources and sinks: CSV drops, message logs, the lake and scratch space."""
