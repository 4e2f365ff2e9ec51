"""DataFrame-to-DataFrame operators: preparation, text, statistics, graphs, geo."""
