"""End-to-end trade load and load tracing."""
