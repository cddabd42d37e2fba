"""Column expressions for paths, annotation documents, manifests and bounding boxes."""
