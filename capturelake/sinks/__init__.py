"""Output sinks: tables with atomic commits, and file exports."""
