"""Job entry points that read and write catalog tables or files."""
