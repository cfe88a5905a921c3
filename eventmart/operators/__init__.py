"""DataFrame-to-DataFrame operators: cleaning, profiling, queries, views, slicers, reports, marts, measures and chart data."""
