"""Declarative detection rules turned into Spark column expressions.

The rule table is configuration (tens of rows), so it is read on the driver and each rule
becomes one boolean ``Column``.  All rules then run in a single pass over the data:
``explode(array_compact(array(when(cond_i, rule_i), ...)))`` emits one row per match.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsentry.functions import json as J
from logsentry.operators.enrich import window_start
from logsentry.schemas import FEATURE_NAMES, K, RULE_MATCH_COLUMNS

ORDERED_OPS = (">", ">=", "<", "<=")
EQUALITY_OPS = ("==", "=", "!=")
SUPPORTED_OPS = ORDERED_OPS + EQUALITY_OPS
THRESHOLD = "feature_threshold"
LOG_MATCH = "log_match"


class RuleError(ValueError):
    """A rule that cannot be evaluated (unsupported operator)."""


@dataclass
class Rule:
    rule_id: str
    name: str
    category: str
    severity: str
    description: str
    rule_type: str
    spec: dict = field(default_factory=dict)


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read and validate the rule table; defaults fill missing header fields."""
    out = []
    for r in rules.orderBy("rule_id").collect():
        try:
            spec = json.loads(r["spec"]) if r["spec"] else {}
        except ValueError:
            spec = {}
        rule = Rule(r["rule_id"], r["name"] or r["rule_id"], r["category"] or "general",
                    r["severity"] or "medium", r["description"] or "", r["rule_type"] or "",
                    spec if isinstance(spec, dict) else {})
        _validate(rule)
        out.append(rule)
    return out


def _conditions(rule: Rule) -> list[dict]:
    spec = rule.spec
    if rule.rule_type == THRESHOLD:
        expr = spec.get("expr")
        if isinstance(expr, dict):
            items = expr.get("all_of") if "all_of" in expr else expr.get("any_of") or []
            return [c for c in items if isinstance(c, dict)]
        return [spec]
    if rule.rule_type == LOG_MATCH:
        match = spec.get("match") or {}
        return [c for c in (match.get("any_of") or []) if isinstance(c, dict) and "contains" not in c]
    return []


def _validate(rule: Rule) -> None:
    for c in _conditions(rule):
        op = c.get("op", "==" if rule.rule_type == LOG_MATCH else None)
        if op is not None and op not in SUPPORTED_OPS:
            raise RuleError(f"rule {rule.rule_id}: unsupported operator {op!r}")


def _compare(left: Column, op: str, value) -> Column:
    if op == ">":
        return left > value
    if op == ">=":
        return left >= value
    if op == "<":
        return left < value
    if op == "<=":
        return left <= value
    if op in ("==", "="):
        return left == value
    return left != value


def _feature_condition(c: dict) -> Column:
    fld, op, value = c.get("field"), c.get("op"), c.get("value")
    if fld is None or op is None or not isinstance(value, (int, float)):
        return F.lit(False)
    left = F.col(fld).cast("double") if fld in FEATURE_NAMES else F.lit(0.0)
    return F.coalesce(_compare(left, op, float(value)), F.lit(False))


def threshold_condition(rule: Rule) -> Column:
    expr = rule.spec.get("expr")
    if isinstance(expr, dict):
        if "all_of" in expr:
            cond = F.lit(True)
            for c in expr.get("all_of") or []:
                cond = cond & _feature_condition(c)
            return cond
        if "any_of" in expr:
            cond = F.lit(False)
            for c in expr.get("any_of") or []:
                cond = cond | _feature_condition(c)
            return cond
        return F.lit(False)
    return _feature_condition(rule.spec)


def _path_value_condition(pv: Column, c: dict) -> Column:
    path = c.get("payload_path") or []
    if isinstance(path, str):
        path = path.split(".")
    op, value = c.get("op", "=="), c.get("value")
    jpath = "$" + "".join(f"['{p}']" for p in path)
    x = J.at(pv, jpath)
    k = J.kind(x)
    if isinstance(value, bool):
        eq = (k == "BOOLEAN") & (F.try_variant_get(x, "$", "boolean") == F.lit(value))
        num = None
    elif isinstance(value, (int, float)):
        numeric = k.isin(*J.INTEGRAL_KINDS) | k.startswith("DECIMAL") | (k == "DOUBLE") | (k == "FLOAT")
        num = F.when(numeric, F.try_variant_get(x, "$", "double"))
        eq = num == F.lit(float(value))
    elif isinstance(value, str):
        eq = (k == "STRING") & (F.try_variant_get(x, "$", "string") == F.lit(value))
        num = None
    elif value is None:
        eq = k == "VOID"
        num = None
    else:
        eq = F.to_json(x) == F.lit(json.dumps(value, separators=(",", ":"), sort_keys=True))
        num = None
    eq = F.coalesce(eq, F.lit(False))
    if op in ("==", "="):
        return eq
    if op == "!=":
        return ~eq
    if num is None:
        return F.lit(False)
    return F.coalesce(_compare(num, op, float(value)), F.lit(False))


def log_condition(rule: Rule, payload: Column, pv: Column) -> Column:
    cond = F.lit(False)
    for c in (rule.spec.get("match") or {}).get("any_of") or []:
        if not isinstance(c, dict):
            continue
        if "contains" in c:
            cond = cond | F.coalesce(payload.contains(str(c["contains"])), F.lit(False))
        elif "payload_path" in c:
            cond = cond | _path_value_condition(pv, c)
    return cond


def _rule_struct(rule: Rule) -> Column:
    return F.struct(F.lit(rule.rule_id).alias("rule_id"), F.lit(rule.name).alias("rule_name"),
                    F.lit(rule.severity).alias("severity"), F.lit(rule.description).alias("description"))


def _explode_matches(df: DataFrame, pairs: list[tuple[Rule, Column]]) -> DataFrame:
    if not pairs:
        return df.select("*", F.lit(None).cast("struct<rule_id:string,rule_name:string,severity:string,"
                                              "description:string>").alias("_m")).filter(F.lit(False))
    arr = F.array_compact(F.array(*[F.when(cond, _rule_struct(r)) for r, cond in pairs]))
    return df.select("*", F.explode(arr).alias("_m"))


def threshold_rule_matches(features: DataFrame, rules: list[Rule]) -> DataFrame:
    pairs = [(r, threshold_condition(r)) for r in rules if r.rule_type == THRESHOLD]
    m = _explode_matches(features, pairs)
    evidence = F.to_json(F.struct(F.lit("feature").alias("type"),
                                  F.struct(*K, *FEATURE_NAMES).alias("features")))
    return m.select(F.col("window_end").alias("created_at"), F.col("window_start").alias("window"), *K,
                    F.lit("*").alias("identity"), "_m.rule_id", "_m.rule_name", "_m.severity", "_m.description",
                    evidence.alias("evidence"))


def log_rule_matches(enriched: DataFrame, rules: list[Rule]) -> DataFrame:
    df = enriched.select(*K, "timestamp", "identity", "ip", "payload",
                         J.parse(F.col("payload")).alias("_pv"))
    pairs = [(r, log_condition(r, F.col("payload"), F.col("_pv"))) for r in rules if r.rule_type == LOG_MATCH]
    m = _explode_matches(df, pairs)
    w = window_start(F.col("timestamp"))
    evidence = F.to_json(F.struct(F.lit("log").alias("type"), F.col("ip"), F.col("timestamp")))
    return m.select((w + F.expr("INTERVAL 5 MINUTES")).alias("created_at"), w.alias("window"), *K, "identity",
                    "_m.rule_id", "_m.rule_name", "_m.severity", "_m.description", evidence.alias("evidence"),
                    "timestamp")


def apply_rules(features: DataFrame, enriched: DataFrame, rules: list[Rule]) -> DataFrame:
    """Union of threshold and log rule matches over all windows (rule types not known are skipped)."""
    return threshold_rule_matches(features, rules).unionByName(
        log_rule_matches(enriched, rules).select(*RULE_MATCH_COLUMNS))
