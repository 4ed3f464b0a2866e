"""Sinks: table appends that create, require or quarantine."""
