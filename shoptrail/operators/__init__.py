"""DataFrame operators: timelines, paths, engagement counts, rankings and summaries."""
