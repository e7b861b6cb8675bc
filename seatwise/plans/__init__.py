"""The ticketing jobs: reports, search, listings, bulk commands, change-feed transforms, quality checks."""
