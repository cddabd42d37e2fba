"""Load, validate and analyse metadata for labelled image datasets on Spark."""

from boxledger.catalog import Catalog

__all__ = ["Catalog"]
