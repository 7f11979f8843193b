"""Match samples to the alert rules that apply to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftmetrics.functions.indicators import like_pattern
from shiftmetrics.operators.lookup import Lookup
from shiftmetrics.schemas import UNASSIGNED

_PREFIX_LENGTH = 3
# Sentinel join key for masks with a wildcard in their prefix. Indicators never contain whitespace.
_WILDCARD_PREFIX = " "
_MAX_PREFILTER_MASKS = 32


class ThresholdRules:
    """Threshold rules, indexed by mask prefix.

    Each sample is equi-joined only to rules that share its indicator's prefix or have a wildcard in their
    prefix. Masks with at most one wildcard are then evaluated without a regex.
    """

    def __init__(self, threshold_rules: DataFrame):
        mask = F.col("indicator_mask")
        prefix = F.substring(mask, 1, _PREFIX_LENGTH)
        rule = F.struct(
            mask.alias("mask"),
            (F.size(F.split(mask, r"\*")) - 1).alias("wildcards"),
            F.substring_index(mask, "*", 1).alias("head"),
            F.substring_index(mask, "*", -1).alias("tail"),
            like_pattern(mask).alias("pattern"),
            "grupo",
            _limit("lower_limit", float("-inf")),
            _limit("upper_limit", float("inf")),
        )
        rules_by_prefix = threshold_rules.select(
            F.when(prefix.contains("*"), _WILDCARD_PREFIX)
            .otherwise(prefix)
            .alias("anchor"),
            "rule_id",
            F.greatest("hits", F.lit(1)).alias("hits"),
            rule.alias("rule"),
        )
        self._filed = Lookup.of(rules_by_prefix, "anchor")

    def covering_masks(self) -> list[str]:
        """Return a short list of masks covering every indicator with a rule, for filtering lines before parsing."""
        masks = (
            self._filed.rows.select("rule.mask")
            .dropna()
            .distinct()
            .take(_MAX_PREFILTER_MASKS + 1)
        )
        return (
            [mask for (mask,) in masks] if len(masks) <= _MAX_PREFILTER_MASKS else ["*"]
        )

    def check(self, samples: DataFrame) -> DataFrame:
        """Return one row per sample and matching rule, with ``rule_id``, ``hits`` and a ``breach`` flag.

        Samples must include their node's ``grupo``. Samples with a null value are dropped.
        """
        matched = self._applying_to(samples.filter(F.col("valor").isNotNull()))
        return matched.select(
            *samples.columns,
            "rule_id",
            "hits",
            _breaches(F.col("valor")).alias("breach")
        )

    def check_packed(self, blocks: DataFrame) -> DataFrame:
        """Like ``check``, but for ``pack_readings`` output, joining the rules once per block instead of per reading.

        Returns ``ts`` and ``valor`` for every breach and for the first reading of each non-breaching run in a block.
        """
        values = F.col("values")

        def should_emit(index: Column) -> Column:
            return (
                (index == 0)
                | _breaches(F.get(values, index))
                | _breaches(F.get(values, index - 1))
            )

        def build_reading(index: Column) -> Column:
            ts = F.timestamp_seconds(F.get("seconds", index))
            value = F.get(values, index)
            return F.struct(
                ts.alias("ts"), value.alias("valor"), _breaches(value).alias("breach")
            )

        has_breach = _breaches(F.array_min(values)) | _breaches(F.array_max(values))
        indices = F.sequence(
            F.lit(0), F.when(has_breach, F.size(values) - 1).otherwise(0)
        )
        readings = F.inline(F.transform(F.filter(indices, should_emit), build_reading))
        return self._applying_to(blocks).select(
            *blocks.drop("seconds", "values").columns, "rule_id", "hits", readings
        )

    def _applying_to(self, df: DataFrame) -> DataFrame:
        prefixes = F.array(
            F.substring("indicador", 1, _PREFIX_LENGTH), F.lit(_WILDCARD_PREFIX)
        )
        keyed_df = df.withColumn("anchor", F.explode(prefixes))
        group_matches = F.col("rule.grupo").isNull() | (
            F.col("rule.grupo") == F.coalesce("grupo", F.lit(UNASSIGNED))
        )
        return self._filed.attach(
            keyed_df, "inner", where=group_matches & _mask_matches()
        )


def _breaches(value: Column) -> Column:
    return ~value.between(F.col("rule.lower_limit"), F.col("rule.upper_limit"))


def _limit(column: str, default: float) -> Column:
    return F.coalesce(F.nanvl(column, F.lit(default)), F.lit(default)).alias(column)


def _mask_matches() -> Column:
    indicator = F.col("indicador")
    rule = F.col("rule")
    middle_matches = (
        F.when(rule["wildcards"] == 0, indicator == rule["mask"])
        .when(
            rule["wildcards"] == 1,
            F.octet_length(indicator) >= F.octet_length(rule["mask"]) - 1,
        )
        .otherwise(F.like(indicator, rule["pattern"]))
    )
    return (
        indicator.startswith(rule["head"])
        & indicator.endswith(rule["tail"])
        & middle_matches
    )
