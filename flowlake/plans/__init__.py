"""Multi-step batch jobs that write to the lake or to a message log."""
