"""Reading landed captures, stored tables and dumps; writing tables and CSV exports."""
