"""Reading sources over date and month ranges, and writing roster targets."""
