"""DataFrame operators: row transforms, keyed and rolling aggregates, the bucketed
prefix scan, repartitioning, event-time audits and word counting."""
