"""The study's pipeline stages as DataFrame transformations, orchestrated by `Study`."""
