"""Query plans that build the analytical tables and their shared views from a `Market`."""
