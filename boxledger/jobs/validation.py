"""Validation checks that a load must pass before it is published."""

from __future__ import annotations

from collections.abc import Sequence

from boxledger.catalog import Catalog
from boxledger.frames import union_all
from boxledger.operators import constraints


class LoadRefused(Exception):
    """The load was rejected and nothing was published. `cause` is an error code, e.g. `missing_list`, `label_clash`."""

    def __init__(self, cause: str, detail: object):
        super().__init__(f"{cause}: {detail}")
        self.cause = cause


def validate(
    written: Catalog,
    rules: Sequence[str] = constraints.SCHEMA_RULES,
    among: Catalog | None = None,
) -> dict[str, int]:
    """Return the row count of each table, or raise `LoadRefused` if the catalog violates any of `rules`.

    If `written` holds only the changed rows of a valid catalog, `among` must contain their keys along with any stored
    keys that they could duplicate or reference.
    """
    key_catalog = among or written
    stats = constraints.collect_validation_stats(written, rules, among)
    table_counts = constraints.get_invalid_row_counts(stats)
    if any(
        table.faulty_rows for table in table_counts
    ) or constraints.has_key_violations(key_catalog, rules, stats):
        checks = union_all(
            [
                constraints.count_row_violations(written, rules),
                constraints.count_key_violations(key_catalog),
            ]
        )
        raise LoadRefused(
            "constraint_violation", checks.where("violations > 0").collect()
        )
    return {table.table_name: table.row_count for table in table_counts}
