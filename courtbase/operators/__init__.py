"""Table jobs: season analytics, fantasy scoring, roles, rosters, identity, quality, sketches."""
