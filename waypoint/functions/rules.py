"""Named data-quality rules as boolean Columns.

A rule passes when its predicate is true; NULL counts as a failure, so a NULL
or NaN coordinate fails a range rule just as an out-of-range one does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from waypoint.contract import PING_CONTRACT, PingContract

REQUIRED_FIELDS = "required_fields"
VALID_COORDINATES = "valid_coordinates"

# Labels for what cleaning does to a raw row, in the order they are tested.
REMOVED_REQUIRED_FIELD = "REMOVED_REQUIRED_FIELD"
REMOVED_INVALID_COORDINATES = "REMOVED_INVALID_COORDINATES"
DUPLICATES_COLLAPSED_TO_ONE = "DUPLICATES_COLLAPSED_TO_ONE"


@dataclass(frozen=True)
class Rule:
    """A named expectation. `passes` is never NULL."""

    name: str
    predicate: Column

    @property
    def passes(self) -> Column:
        return F.coalesce(self.predicate, F.lit(False))

    @property
    def fails(self) -> Column:
        return ~self.passes


def required(*columns: str, name: str = REQUIRED_FIELDS) -> Rule:
    """All listed columns are non-NULL (an empty string passes)."""
    predicate = F.lit(True)
    for c in columns:
        predicate = predicate & F.col(c).isNotNull()
    return Rule(name, predicate)


def within(bounds: dict[str, tuple[float, float]], name: str = VALID_COORDINATES) -> Rule:
    """Every listed column lies in its closed range; NULL and NaN fail."""
    predicate = F.lit(True)
    for c, (low, high) in bounds.items():
        x = F.col(c)
        predicate = predicate & ~F.isnan(x) & x.between(low, high)
    return Rule(name, predicate)


def ping_rules(contract: PingContract = PING_CONTRACT) -> list[Rule]:
    """The two expectations a ping must meet to reach Silver."""
    return [
        required(contract.entity, contract.event_time),
        within(
            {
                contract.latitude: contract.latitude_bounds,
                contract.longitude: contract.longitude_bounds,
            }
        ),
    ]


def all_pass(rules: list[Rule]) -> Column:
    out = F.lit(True)
    for rule in rules:
        out = out & rule.passes
    return out


def disposition(rules: list[Rule], key_count: Column | str) -> Column:
    """What cleaning does to a row: the first failed rule, a collapsed duplicate, or NULL (kept).

    The labels follow the rule order of `ping_rules`: the required-field rule
    first, then the coordinate rule.
    """
    count = F.col(key_count) if isinstance(key_count, str) else key_count
    labels = [REMOVED_REQUIRED_FIELD, REMOVED_INVALID_COORDINATES]
    out = None
    for rule, label in zip(rules, labels):
        out = F.when(rule.fails, F.lit(label)) if out is None else out.when(rule.fails, F.lit(label))
    return out.when(count > 1, F.lit(DUPLICATES_COLLAPSED_TO_ONE))
