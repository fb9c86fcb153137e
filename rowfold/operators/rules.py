"""Ordered validation rules for a parent and a child table, evaluated in a single query plan.

The plan has no joins. Both tables are unioned and aggregated to one row of counters per parent key,
which covers both row-level and parent-child rules. Only a uniqueness rule on a different key needs
its own aggregation. Every shuffle carries partial counts, so a skewed key or scope adds no cost.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame

from rowfold.functions.sql import (
    first_matching_label,
    named,
    one_if,
    quoted,
    struct_of,
    sum_or_zero,
)
from rowfold.operators.frames import union_by_name
from rowfold.operators.keyed import find_groups_with_duplicates, repeated_keys
from rowfold.operators.relation import Relation


class Side(Enum):
    """The table that a rule applies to."""

    PARENT = "parent"
    CHILD = "child"


@dataclass(frozen=True)
class RowRule:
    """Counts the rows that match the SQL predicate `broken`."""

    message: str
    side: Side
    broken: str
    live_only: bool = True


@dataclass(frozen=True)
class UniqueRule:
    """Counts the duplicated values of `columns` among active rows. Nulls compare as equal."""

    message: str
    side: Side
    columns: tuple[str, ...]


class RelationViolation(Enum):
    """Parent-child violation types, each with the SQL expression that counts it per key.

    A null key matches nothing in the other table. A soft-deleted parent still counts as a parent.
    """

    ORPHAN = "IF(family IS NULL OR parent_rows = 0, live_child_rows, 0)"
    CHILDLESS = "IF(nested_children = 0, live_parent_rows, 0)"
    NO_AMOUNT = "IF(nested_children > 0, live_child_rows - amounts, 0)"
    NO_TOTAL = "IF(nested_children > 0 AND total IS NULL, 1, 0)"


@dataclass(frozen=True)
class RelationRule:
    """Counts one type of parent-child violation."""

    message: str
    fault: RelationViolation


Rule = RowRule | UniqueRule | RelationRule


@dataclass(frozen=True)
class RuleSet:
    """Validation rules in reporting order, numbered from 1."""

    relation: Relation
    rules: tuple[Rule, ...]

    @property
    def _by_column(self) -> dict[str, Rule]:
        return {f"rule_{rule_no}": rule for rule_no, rule in enumerate(self.rules, 1)}

    def report(self, parents: DataFrame, children: DataFrame) -> DataFrame:
        """Return one row per rule: `rule_no`, `message` and the `violations` count, even if 0."""
        rule_structs = (
            struct_of(
                rule_no=str(rule_no), message=quoted(rule.message), violations=column
            )
            for rule_no, (column, rule) in enumerate(self._by_column.items(), 1)
        )
        counts = self._tally(parents, children, (), exact=True)
        return counts.selectExpr(f"inline(array({', '.join(rule_structs)}))")

    def verdicts(
        self, parents: DataFrame, children: DataFrame, scope: Sequence[str] = ()
    ) -> DataFrame:
        """Validate each `scope` group independently, or all rows together if `scope` is empty.

        `rule_no` and `message` identify the first violated rule and are null if all rules pass. The
        same scan yields `parent_rows`, `child_rows`, `live_parent_rows`, `nested_children` (active
        children of active parents) and their `total`.
        """
        rules = self._by_column
        when_clauses = " ".join(
            f"WHEN {column} > 0 THEN {n}" for n, column in enumerate(rules, 1)
        )
        message = first_matching_label(
            {rule.message: f"{column} > 0" for column, rule in rules.items()}
        )
        return (
            self._tally(parents, children, scope, exact=False)
            .select("*", *named(rule_no=f"CASE {when_clauses} END", message=message))
            .drop(*rules)
        )

    def _tally(
        self, parents: DataFrame, children: DataFrame, scope: Sequence[str], exact: bool
    ) -> DataFrame:
        """Count violations, with one column per rule.

        Unless `exact` is set, a duplicate count only indicates whether any duplicates exist.
        """
        tables = {Side.PARENT: parents, Side.CHILD: children}
        per_key_exprs, duplicate_dfs = {}, []
        for column, rule in self._by_column.items():
            match rule:
                case RelationRule():
                    per_key_exprs[column] = rule.fault.value
                case UniqueRule(side=Side.PARENT, columns=(self.relation.parent_key,)):
                    per_key_exprs[column] = one_if("live_parent_rows > 1")
                case UniqueRule():
                    active_df = tables[rule.side].filter(self._is_live(rule.side))
                    *leading_cols, last_col = rule.columns
                    group_by = list(dict.fromkeys([*scope, *leading_cols]))
                    if exact:
                        duplicates = repeated_keys(active_df, [*group_by, last_col])
                    else:
                        duplicates = find_groups_with_duplicates(
                            active_df, group_by, last_col
                        )
                    duplicate_dfs.append(
                        duplicates.selectExpr(*scope, f"1L AS {column}")
                    )

        per_key_df = self._families(tables, scope).select("*", *named(**per_key_exprs))
        count_cols = [
            "parent_rows",
            "child_rows",
            "live_parent_rows",
            "nested_children",
        ]
        aggregates = named(
            **{
                column: sum_or_zero(column)
                for column in [*count_cols, *self._by_column]
            },
            total=self.relation.total_of("IF(nested_children > 0, total, NULL)"),
        )
        return (
            union_by_name([per_key_df, *duplicate_dfs]).groupBy(*scope).agg(*aggregates)
        )

    def _families(
        self, tables: dict[Side, DataFrame], scope: Sequence[str]
    ) -> DataFrame:
        """Aggregate to one row of counters for each parent key found in either table."""
        union_df = union_by_name(
            self._counters(side, df, scope) for side, df in tables.items()
        )
        counters = [
            name
            for name in union_df.columns
            if name not in (*scope, "family", "amount")
        ]
        aggregates = named(
            **{name: f"count_if({name})" for name in counters},
            amounts="count(amount)",
            total=self.relation.total_of("amount"),
        )
        nested_count_expr = (
            "IF(family IS NOT NULL AND live_parent_rows > 0, live_child_rows, 0)"
        )
        per_key_df = union_df.groupBy(*scope, "family").agg(*aggregates)
        return per_key_df.select("*", *named(nested_children=nested_count_expr))

    def _counters(self, side: Side, df: DataFrame, scope: Sequence[str]) -> DataFrame:
        is_active = self._is_live(side)
        if side is Side.PARENT:
            exprs = {"family": self.relation.parent_key}
        else:
            amount = f"IF({is_active}, {self.relation.amount}, NULL)"
            exprs = {"family": self.relation.foreign_key, "amount": amount}
        exprs |= {f"{side.value}_rows": "true", f"live_{side.value}_rows": is_active}
        for column, rule in self._by_column.items():
            if isinstance(rule, RowRule) and rule.side is side:
                exprs[column] = (
                    f"({is_active}) AND ({rule.broken})"
                    if rule.live_only
                    else rule.broken
                )
        return df.select(*scope, *named(**exprs))

    def _is_live(self, side: Side) -> str:
        return (
            self.relation.parent_live
            if side is Side.PARENT
            else self.relation.child_live
        )
