"""Generic DataFrame operators that avoid single-task bottlenecks on any key, group or ranking."""
