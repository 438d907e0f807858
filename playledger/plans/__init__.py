"""Jobs that combine operators with storage. Each is safe to rerun after an interruption."""
