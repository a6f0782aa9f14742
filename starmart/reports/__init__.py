"""Pure transformations that build reports and dashboard data from the gold star schema."""
