"""DataFrame-in, DataFrame-out jobs of the retail lakehouse."""
