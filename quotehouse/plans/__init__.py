"""Jobs that compose the operators over a warehouse root and store results."""
