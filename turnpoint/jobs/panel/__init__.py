"""Jobs that build, filter and impute the ZIP-by-month panel."""
