"""DataFrame transformations for merges, validation, reports and box geometry."""
