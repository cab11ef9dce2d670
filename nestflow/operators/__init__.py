"""DataFrame operators: nested-data projections, set aggregations, graph and similarity jobs."""
