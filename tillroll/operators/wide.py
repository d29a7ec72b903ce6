"""Wide tables from a declarative join specification.

A specification names a base relation, an ordered list of joins and the
output expressions::

    {"base": {"ref": "stg_orders", "alias": "o"},
     "joins": [{"ref": "stg_customers", "alias": "c", "type": "left",
                "on": "o.customer_id = c.customer_id"}, ...],
     "columns": [{"expr": "o.order_id", "alias": "order_id"}, ...]}

``joins`` is optional and ``type`` defaults to ``left``.  Join types and
conditions are Spark SQL text, so inner, outer, semi, anti, cross and theta
joins are all expressible; output expressions may call any Spark SQL
function.  The joins are folded left-deep in the order given and Catalyst
chooses each join's strategy (broadcast for small lookups, sort-merge for
the fan-out), with AQE splitting skewed partitions at run time.

A left join whose condition needs only one inner-joined relation may name that
relation's alias in ``within``.  It then happens before that relation is joined
itself, which gives the same rows, but shuffles narrow ones for the lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_JOIN_TYPES = {
    "inner": "inner",
    "cross": "cross",
    "left": "left",
    "left outer": "left",
    "leftouter": "left",
    "left_outer": "left",
    "right": "right",
    "right outer": "right",
    "rightouter": "right",
    "right_outer": "right",
    "full": "full",
    "full outer": "full",
    "fullouter": "full",
    "full_outer": "full",
    "outer": "full",
    "left semi": "left_semi",
    "leftsemi": "left_semi",
    "left_semi": "left_semi",
    "semi": "left_semi",
    "left anti": "left_anti",
    "leftanti": "left_anti",
    "left_anti": "left_anti",
    "anti": "left_anti",
}


class SpecError(ValueError):
    """The join specification is malformed."""


@dataclass(frozen=True)
class Join:
    ref: str
    alias: str
    how: str
    on: str | None
    broadcast: bool = False
    within: str | None = None


@dataclass(frozen=True)
class WideSpec:
    base_ref: str
    base_alias: str
    joins: tuple[Join, ...]
    columns: tuple[tuple[str, str], ...]

    @property
    def refs(self) -> list[str]:
        return [self.base_ref] + [j.ref for j in self.joins]


def _require(d: dict, k: str, where: str):
    if not isinstance(d, dict) or k not in d or d[k] in (None, ""):
        raise SpecError(f"{where}: missing '{k}'")
    return d[k]


def parse_spec(spec: dict) -> WideSpec:
    """Validate a specification and normalise it.

    Accepts a YAML-1.1-loaded mapping in which the bare key ``on`` became the
    boolean ``True``.
    """
    if not isinstance(spec, dict):
        raise SpecError("specification must be a mapping")
    base = _require(spec, "base", "spec")
    base_ref = _require(base, "ref", "base")
    base_alias = _require(base, "alias", "base")
    aliases = [base_alias]
    joins = []
    for i, j in enumerate(spec.get("joins") or []):
        where = f"joins[{i}]"
        ref = _require(j, "ref", where)
        alias = _require(j, "alias", where)
        raw_type = str(j.get("type") or "left").strip().lower()
        how = _JOIN_TYPES.get(" ".join(raw_type.split()))
        if how is None:
            raise SpecError(f"{where}: unknown join type '{j.get('type')}'")
        on = j.get("on", j.get(True))
        if how != "cross" and (on is None or str(on).strip() == ""):
            raise SpecError(f"{where}: a {how} join needs an 'on' condition")
        if alias in aliases:
            raise SpecError(f"{where}: alias '{alias}' used twice")
        within = j.get("within")
        if within and (how != "left" or not any(x.alias == within and x.how == "inner" and not x.within for x in joins)):
            raise SpecError(f"{where}: only a left join can be 'within', and only within an earlier inner join")
        aliases.append(alias)
        joins.append(Join(ref, alias, how, None if on is None else str(on), bool(j.get("broadcast", False)), within))
    cols = spec.get("columns")
    if not cols:
        raise SpecError("spec: 'columns' must list at least one output expression")
    out = []
    names = set()
    for i, c in enumerate(cols):
        expr = _require(c, "expr", f"columns[{i}]")
        alias = c.get("alias") or expr.split(".")[-1]
        if alias in names:
            raise SpecError(f"columns[{i}]: output name '{alias}' used twice")
        names.add(alias)
        out.append((str(expr), str(alias)))
    return WideSpec(base_ref, base_alias, tuple(joins), tuple(out))


def build_wide(tables: dict[str, DataFrame], spec: dict | WideSpec) -> DataFrame:
    """Fold the specification's joins over the named tables and project its columns."""
    s = spec if isinstance(spec, WideSpec) else parse_spec(spec)
    missing = [r for r in s.refs if r not in tables]
    if missing:
        raise SpecError(f"unknown relations {missing}; known: {sorted(tables)}")

    def relation(j: Join) -> DataFrame:
        df = (F.broadcast(tables[j.ref]) if j.broadcast else tables[j.ref]).alias(j.alias)
        for lookup in s.joins:
            if lookup.within == j.alias:
                df = df.join(relation(lookup), F.expr(lookup.on), lookup.how)
        return df

    df = tables[s.base_ref].alias(s.base_alias)
    for j in s.joins:
        if j.within:
            continue
        right = relation(j)
        if j.how == "cross":
            df = df.crossJoin(right) if j.on is None else df.join(right, F.expr(j.on), "inner")
        else:
            df = df.join(right, F.expr(j.on), j.how)
    return df.select(*[F.expr(e).alias(a) for e, a in s.columns])
