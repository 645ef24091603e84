"""Models trained on the source tables: user preferences, fares, locations, block faults and log templates."""
