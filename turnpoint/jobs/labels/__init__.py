"""Jobs that define and validate the transition labels."""
