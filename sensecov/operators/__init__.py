"""Table-level jobs: normalisers, coverage, participants, report, cohort summaries."""
