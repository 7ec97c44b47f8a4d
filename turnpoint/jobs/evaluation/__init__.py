"""Jobs that evaluate published scores against actual outcomes."""
