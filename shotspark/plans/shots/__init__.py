"""Jobs that transform raw shot counts into named, expanded and recoded shots, with checks and reports."""
