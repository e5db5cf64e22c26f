"""Where data comes from and goes to: stored tables, JSON feeds, the warehouse."""
