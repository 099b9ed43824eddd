"""Reading, writing and incrementally ingesting the retail tables."""
