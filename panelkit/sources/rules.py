"""Scoring rule sets: event-code weights per rule set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 20 event codes of the default rule set, in their customary order:
# goal, assist, clean sheet, penalty saved, shot on the post, tackle, save,
# shot saved, shot wide, foul suffered, penalty won, penalty missed, own goal,
# red card, yellow card, goal conceded, penalty conceded, foul committed,
# offside, incomplete pass.
DEFAULT_CODE_ORDER = [
    "G", "A", "SG", "DP", "FT", "DS", "DE", "FD", "FF", "FS",
    "PS", "PP", "GC", "CV", "CA", "GS", "PC", "FC", "I", "PI",
]


def weight_maps(scoring_rules: DataFrame) -> DataFrame:
    """One row per rule set with its weights as a map from event code to weight."""
    rules = scoring_rules.where(F.col("code").isNotNull()).groupBy("rule_set_id", "code").agg(
        F.max("weight").alias("weight"))
    entries = F.collect_list(F.struct("code", "weight"))
    return rules.groupBy("rule_set_id").agg(F.map_from_entries(entries).alias("weights"))


def order_codes(rule_codes: set[str] | list[str], payload_codes: set[str] | list[str]) -> list[str]:
    """Column order for counter codes: default codes first, then other rule codes, then the rest."""
    rule_codes, payload_codes = set(rule_codes), set(payload_codes)
    known = [c for c in DEFAULT_CODE_ORDER if c in rule_codes or c in payload_codes]
    extra_rules = sorted(c for c in rule_codes if c not in DEFAULT_CODE_ORDER)
    extra_payload = sorted(c for c in payload_codes if c not in DEFAULT_CODE_ORDER and c not in rule_codes)
    return known + extra_rules + extra_payload


def weighted_count(weights: Column, code: str | Column, count: Column) -> Column:
    """count x weight; the raw count when the set lacks the code; 0 when the count is missing."""
    weight = F.try_element_at(weights, F.lit(code))
    return F.coalesce(count * F.coalesce(weight, F.lit(1.0)), F.lit(0.0))
