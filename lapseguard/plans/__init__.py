"""Declarative run configuration: run context, reminder rules and migration plans."""
