"""The foreign key relationship between a parent table and a child table."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Relation:
    """A one-to-many relationship. All fields except the two keys are SQL expressions.

    Attributes:
        parent_key: The parent's key column.
        foreign_key: The child column that references `parent_key`.
        amount: A child's decimal contribution to its parent's total; null if unknown.
        total_type: The decimal type that a parent's total must fit.
        parent_live: The predicate for active parents; the others are treated as soft-deleted.
        child_live: The equivalent predicate for children.
    """

    parent_key: str
    foreign_key: str
    amount: str = "CAST(0 AS DECIMAL(12, 2))"
    total_type: str = "decimal(38,2)"
    parent_live: str = "true"
    child_live: str = "true"

    def total_of(self, amount: str) -> str:
        """Build an aggregate that sums non-null amounts; null if there are none or on overflow."""
        widened = f"coalesce({amount}, CAST(NULL AS {self.total_type}))"
        return f"try_cast(try_sum({widened}) AS {self.total_type})"
