"""Keyword rules that tag item lines with product categories.

Rules are data (the ``category_rules`` table).  The table is small and fixed
in size, so it is read once on the driver, size-checked, and compiled into
plain column expressions: the tagging itself then runs as a projection inside
whole-stage codegen on the executors, with no join against the rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Compiling more rules than this into one projection would exceed what a
# single generated method handles well; a larger rule set is a different job.
MAX_RULES = 200
MAX_TERMS = 5000


@dataclass(frozen=True)
class Rule:
    category: str
    include: tuple[str, ...]
    exclude: tuple[str, ...]
    venue_ids: tuple[int, ...]
    exact_names: tuple[str, ...]
    in_basket_model: bool


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read the rule table, refusing one too large to compile."""
    rows = rules.orderBy("category").limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} category rules")
    out = [Rule(r["category"], tuple(r["include"] or ()), tuple(r["exclude"] or ()),
                tuple(r["venue_ids"] or ()), tuple(r["exact_names"] or ()),
                bool(r["in_basket_model"]))
           for r in rows]
    terms = sum(len(r.include) + len(r.exclude) + len(r.exact_names) for r in out)
    if terms > MAX_TERMS:
        raise ValueError(f"{terms} rule terms exceed the limit of {MAX_TERMS}")
    return out


def _any_contains(text: Column, terms) -> Column:
    if not terms:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.contains(text, F.lit(t)) for t in terms])


def name_match(rule: Rule, lowered_name: Column) -> Column:
    """Lower-cased name holds an include term and no exclude term (plain substrings).

    A null name matches nothing.
    """
    hit = _any_contains(lowered_name, rule.include) & ~_any_contains(lowered_name, rule.exclude)
    return F.coalesce(hit, F.lit(False))


def venue_match(rule: Rule, venue_id: Column, venue: Column) -> Column:
    """The receipt's venue id is listed, or its name equals a listed name exactly."""
    hit = F.lit(False)
    if rule.venue_ids:
        hit = hit | venue_id.isin(list(rule.venue_ids))
    if rule.exact_names:
        hit = hit | venue.isin(list(rule.exact_names))
    return F.coalesce(hit, F.lit(False))


def lowered(name: Column) -> Column:
    """The name lower-cased, with nothing else changed."""
    return F.lower(name)
