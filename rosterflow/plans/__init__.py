"""Jobs that compose the operators: staging, published tables, the full build and incremental updates."""
