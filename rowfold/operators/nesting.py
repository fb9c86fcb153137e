"""Denormalize a child table into its parent table, as one ordered array per parent or as pages."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rowfold.functions.sql import named, struct_of
from rowfold.operators.keyed import join_many_to_one, semi_join
from rowfold.operators.relation import Relation
from rowfold.operators.running import OrderedGroups


@dataclass(frozen=True)
class DocumentModel:
    """Mapping from a parent and its active children to a document. Values are SQL expressions.

    Attributes:
        relation: How the two tables are joined and totalled.
        element: The fields of an embedded child, derived from the child's columns.
        fields: The fields of the document, derived from the parent's columns plus `children`
            (the array) and `total` (the sum of the child amounts).
        order_by: The child columns that sort the array, ascending with nulls first. The element's
            fields break ties, or determine the order if no columns are given.
        keep_childless: Whether a parent without children produces a document, with an empty array
            and a total of 0.
    """

    relation: Relation
    element: Mapping[str, str]
    fields: Mapping[str, str]
    order_by: tuple[str, ...] = ()
    keep_childless: bool = False

    @property
    def array(self) -> str:
        """The aggregate that collects and sorts children, as `collect_list` guarantees no order."""
        sort_keys = {
            f"key_{index}": column for index, column in enumerate(self.order_by)
        }
        sort_struct = struct_of(**sort_keys, element=struct_of(**self.element))
        return f"sort_array(collect_list({sort_struct})).element"


def _live_keys(
    relation: Relation, parents: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    active_parents = parents.filter(relation.parent_live)
    return active_parents.selectExpr(
        *scope, f"{relation.parent_key} AS {relation.foreign_key}"
    )


def live_children(
    relation: Relation, parents: DataFrame, children: DataFrame
) -> DataFrame:
    """Return the active children of active parents. Soft deletes cascade to children."""
    keys = _live_keys(relation, parents)
    return join_many_to_one(
        children.filter(relation.child_live), keys, keys.columns, "semi"
    )


def nest(
    model: DocumentModel,
    parents: DataFrame,
    children: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build one document per active parent.

    The `scope` columns extend the join key and are appended to the output. Children are read and
    shuffled once, and only those that end up in a document are collected. Each document is a single
    row; for parents with too many children for one row, see `paginate`.
    """
    relation = model.relation
    keys = _live_keys(relation, parents, scope)
    children_by_parent = (
        semi_join(children.filter(relation.child_live), keys, keys.columns)
        .groupBy(*keys.columns)
        .agg(*named(_children=model.array, _total=relation.total_of(relation.amount)))
        .withColumnRenamed(relation.foreign_key, relation.parent_key)
    )
    if model.keep_childless:
        how = "left"
        child_cols = named(children="nvl(_children, array())", total="nvl(_total, 0)")
    else:
        how = "inner"
        child_cols = named(children="_children", total="_total")
    return (
        parents.filter(relation.parent_live)
        .join(children_by_parent, [*scope, relation.parent_key], how)
        .select("*", *child_cols)
        .select(*named(**model.fields), *scope)
    )


def paginate(
    model: DocumentModel, parents: DataFrame, children: DataFrame, page_size: int
) -> DataFrame:
    """Split each active parent's children into pages, so no row or task has to hold them all.

    Returns the foreign key, `page_no` (1-based), `page_count`, `children`, `page_total` and the
    parent's `total`. The model's first sort column must be an integer.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    relation = model.relation
    key = model.relation.foreign_key
    total_expr = relation.total_of(relation.amount)
    parent_aggs = named(
        page_count=f"int((count(*) - 1) DIV {page_size} + 1)", total=total_expr
    )
    parent_totals = children.filter(relation.child_live).groupBy(key).agg(*parent_aggs)
    pages = (
        OrderedGroups.measure(children, [key], model.order_by)
        .with_position(live_children(relation, parents, children))
        .groupBy(key, *named(page_no=f"int(position DIV {page_size} + 1)"))
        .agg(*named(children=model.array, page_total=total_expr))
    )
    return join_many_to_one(pages, parent_totals, [key]).select(
        key, "page_no", "page_count", "children", "page_total", "total"
    )
