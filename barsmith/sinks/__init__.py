"""Writers. Every writer is safe to rerun: it either replaces whole partitions
or appends only rows whose key the target does not hold yet."""
