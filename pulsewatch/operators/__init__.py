"""DataFrame operators: global ordering and row frames, dashboard series operators, statistics."""
