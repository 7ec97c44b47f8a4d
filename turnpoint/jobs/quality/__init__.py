"""Jobs that audit the inputs and the panel."""
