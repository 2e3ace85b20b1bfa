"""Statistics for comparing groups, derived from counts and moments aggregated in Spark."""
