"""The warehouse jobs: staging loads, dimensions, facts, marts and reports."""
