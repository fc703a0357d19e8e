"""Reading tables and feeds, and writing results."""
