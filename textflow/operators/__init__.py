"""Reports, rewrites and models as DataFrame operations over wire records, deliveries,
predictions, labels, object versions and the lake."""
