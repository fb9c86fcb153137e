"""Validate incoming rows against a relational table's constraints before loading them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowfold.functions.sql import any_null, first_matching_label, named, one_if
from rowfold.operators.frames import union_by_name
from rowfold.operators.keyed import (
    first_per_key,
    join_many_to_one,
    last_per_key,
    lookup_join,
    semi_join,
    anti_join,
)


@dataclass(frozen=True)
class Constraints:
    """Constraints that apply to every row of a table, including soft-deleted rows.

    Attributes:
        key: The primary key column.
        required: Columns that must be non-null after defaults are applied.
        defaults: SQL expressions that replace null values, by column name.
        checks: Named SQL check constraints, which must not evaluate to false.
        unique: Columns that form a unique constraint in addition to the primary key.
        foreign_key: A column that references the parent table's column of the same name.
    """

    key: str
    required: tuple[str, ...]
    defaults: Mapping[str, str] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    foreign_key: str | None = None

    def with_defaults(self, rows: DataFrame) -> DataFrame:
        """Replace nulls with the column defaults."""
        return rows.withColumns(
            {
                name: F.expr(f"coalesce({name}, {value})")
                for name, value in self.defaults.items()
            }
        )


def validate_upsert(
    constraints: Constraints,
    target: DataFrame,
    rows: DataFrame,
    arrival: str,
    parents: DataFrame | None = None,
) -> DataFrame:
    """Validate `rows` for an upsert into `target` and flag constraint violations.

    Adds `broken_constraint`, which is null for the rows to write. Valid rows are deduplicated by
    primary key, keeping the latest by `arrival`. That row is still rejected if its unique key
    belongs to another target row or to a deduplicated row that arrived earlier.
    """
    rows = incoming_df = constraints.with_defaults(rows)
    columns = rows.columns
    violations = {"not_null": any_null(constraints.required)}
    violations |= {name: f"NOT ({check})" for name, check in constraints.checks.items()}
    if constraints.foreign_key:
        parent_keys = parents.selectExpr(constraints.foreign_key, "true AS _has_parent")
        rows = lookup_join(rows, parent_keys, [constraints.foreign_key])
        violations["foreign_key"] = "_has_parent IS NULL"
    checked_df = rows.select(
        *columns, *named(broken_constraint=first_matching_label(violations))
    )

    candidates = last_per_key(
        checked_df.filter("broken_constraint IS NULL"), [constraints.key], arrival
    )
    if constraints.unique:
        unique_key = list(constraints.unique)
        existing_df = semi_join(
            target, incoming_df.select(*unique_key).distinct(), unique_key
        )
        key_lookup = (
            candidates.groupBy(*unique_key)
            .agg(*named(_first_claim=f"min({arrival})"))
            .join(
                existing_df.selectExpr(*unique_key, f"{constraints.key} AS _holder"),
                unique_key,
                "left",
            )
        )
        conflict_expr = f"_holder != {constraints.key} OR _first_claim < {arrival}"
        candidates = join_many_to_one(candidates, key_lookup, unique_key).select(
            *columns,
            *named(broken_constraint=first_matching_label({"unique": conflict_expr})),
        )
    return checked_df.filter("broken_constraint IS NOT NULL").unionByName(candidates)


def count_insert_violations(
    constraints: Constraints,
    target: DataFrame,
    rows: DataFrame,
    batch: str,
    arrival: str,
    parents: DataFrame | None = None,
    new_parents: DataFrame | None = None,
) -> DataFrame:
    """Count the constraint violations from inserting each batch of `rows` into `target`.

    Returns partial counts to be summed per `batch`: `rows`, `null_rows`, `check_rows`,
    `key_conflicts`, `unique_conflicts` and `orphan_rows`. A key conflicts if it exists in the
    target or any earlier row. A parent must be in `parents` or in the same batch of `new_parents`.
    """
    check_failed = (
        " OR ".join(f"NOT ({check})" for check in constraints.checks.values())
        or "false"
    )
    row_counters = named(
        rows="1L",
        null_rows=one_if(any_null(constraints.required)),
        check_rows=one_if(check_failed),
    )
    counts = [
        constraints.with_defaults(rows).select(batch, *row_counters),
        _count_key_conflicts(
            target, rows, [constraints.key], batch, arrival, "key_conflicts"
        ),
    ]
    if constraints.unique:
        unique_key = constraints.unique
        counts.append(
            _count_key_conflicts(
                target, rows, unique_key, batch, arrival, "unique_conflicts"
            )
        )
    if fk := constraints.foreign_key:
        fk_counts = (
            rows.dropna(subset=[fk])
            .groupBy(batch, fk)
            .agg(*named(orphan_rows="count(*)"))
        )
        unmatched_df = anti_join(
            fk_counts, new_parents.select(batch, fk).distinct(), [batch, fk]
        )
        counts.append(join_many_to_one(unmatched_df, parents, [fk], "anti").drop(fk))
    return union_by_name(counts)


def _count_key_conflicts(
    target: DataFrame,
    rows: DataFrame,
    key: Sequence[str],
    batch: str,
    arrival: str,
    alias: str,
) -> DataFrame:
    """Count each row with a non-null key as a conflict, then subtract each new key's first row.

    This avoids a row-level join on a potentially skewed key.
    """
    keys_df = rows.dropna(subset=list(key)).select(*key, batch, arrival)
    new_keys_df = anti_join(first_per_key(keys_df, key, arrival), target, key)
    return union_by_name(
        [
            keys_df.selectExpr(batch, f"1L AS {alias}"),
            new_keys_df.selectExpr(batch, f"-1L AS {alias}"),
        ]
    )
