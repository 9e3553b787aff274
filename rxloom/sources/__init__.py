"""Declared feed schemas and readers, versioned table sinks with a run log, validated loads."""
