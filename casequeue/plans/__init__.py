"""Jobs that build, store and report the review tables, in batch and incrementally."""
