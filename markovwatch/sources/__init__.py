"""Sources: input tables, transaction lines and alert messages."""
