"""Jobs that follow log files as they land."""
