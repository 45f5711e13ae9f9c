"""Readers and cleaners of the raw inputs: fetch log, live feeds, schedule, rosters, corrections."""
