"""DataFrame-in, DataFrame-out building blocks, one module per domain."""
