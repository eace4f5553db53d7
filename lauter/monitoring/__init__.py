"""Source and load monitoring reports for on-call engineers."""
