"""Movie rating reports by movie, time period and user."""
