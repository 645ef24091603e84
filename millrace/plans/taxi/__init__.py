"""Area graph and fare analysis for taxi trips."""
