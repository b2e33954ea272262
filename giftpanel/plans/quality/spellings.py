"""Canonicalise free-text spellings of provinces, districts and parties.

Records are counted per spelling first, so all matching works on distinct spellings.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.functions.money import total
from giftpanel.functions.text import fold_label, remove_whitespace
from giftpanel.operators.joins import null_safe_join, recode
from giftpanel.operators.ranking import get_top_n_rows
from giftpanel.plans.cleaning import clean_records
from giftpanel.plans.curated import aggregate_totals
from giftpanel.runtime.workspace import materialise
from giftpanel.schemas import PANEL_KEYS
from giftpanel.sources.inputs import Inputs

MAX_EDIT_DISTANCE = 2
MIN_NAME_LENGTH = 5
MIN_ABBREVIATION_LENGTH = 3


def match_provinces(spellings: DataFrame, province_codes: DataFrame) -> DataFrame:
    """Add the official ``province_code`` for each ``contributor_province_code``, and the rule that matched.

    Whitespace is ignored. ``matched_by`` is the first rule that applies: ``code`` (exact code match), ``name``
    (within two edits of a province name), ``prefix`` (unambiguous prefix of a province name), or ``none``.
    """
    province_names = province_codes.select(
        remove_whitespace(F.lower("province_name")).alias("name"), "province_code"
    )
    match_key = F.col("stem")
    name = F.col("name")
    code = F.col("province_code")

    code_lookup = province_codes.select(
        code.alias("stem"), code.alias("by_code")
    ).distinct()
    prefix_lookup = (
        province_names.withColumn(
            "length", _explode_range(F.lit(MIN_ABBREVIATION_LENGTH), F.length(name))
        )
        .groupBy(F.left(name, F.col("length")).alias("stem"))
        .agg(F.when(F.min(code) == F.max(code), F.min(code)).alias("by_prefix"))
    )
    # Strings within two edits differ in length by at most two, so length can serve as the join key.
    min_length = F.greatest(F.length(name) - MAX_EDIT_DISTANCE, F.lit(MIN_NAME_LENGTH))
    length_lookup = province_names.withColumn(
        "length", _explode_range(min_length, F.length(name) + MAX_EDIT_DISTANCE)
    )
    edit_distance = F.levenshtein(match_key, name, MAX_EDIT_DISTANCE)

    matches = (
        spellings.withColumn(
            "stem", remove_whitespace(F.col("contributor_province_code"))
        )
        .join(
            length_lookup,
            (F.length(match_key) == F.col("length")) & (edit_distance >= 0),
            "left",
        )
        .groupBy(*spellings.columns, "stem")
        .agg(F.min_by(code, F.struct(edit_distance, code)).alias("by_name"))
        .join(code_lookup, "stem", "left")
        .join(prefix_lookup, "stem", "left")
    )
    rules = ("code", "name", "prefix")
    matched_rule = F.coalesce(
        *(F.when(F.col(f"by_{rule}").isNotNull(), rule) for rule in rules),
        F.lit("none"),
    )
    matched_code = F.coalesce(*(f"by_{rule}" for rule in rules))
    return matches.select(
        *spellings.columns,
        matched_code.alias("province_code"),
        matched_rule.alias("matched_by"),
    )


def _explode_range(start: Column, end: Column) -> Column:
    """Generate one row per integer from ``start`` to ``end`` inclusive, or no rows if ``end < start``."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def canonicalise_spellings(
    spelling_counts: DataFrame, label_col: str, output_col: str
) -> DataFrame:
    """Map each spelling to its most frequent variant that differs only in case, accents or punctuation.

    ``spelling_counts`` has one row per spelling, with its ``n_records``.
    """
    spellings = materialise(
        spelling_counts.withColumn("folded", fold_label(F.col(label_col)))
    ).filter(F.col("folded") != "")
    canonical_spellings = get_top_n_rows(
        spellings, ["folded"], [F.desc("n_records"), label_col], 1
    )
    mapping = null_safe_join(
        spellings,
        canonical_spellings.select("folded", F.col(label_col).alias(output_col)),
        ["folded"],
    )
    return mapping.select(label_col, output_col, "n_records")


def repair_panel(records: DataFrame, province_codes: DataFrame) -> DataFrame:
    """Build the panel with official province codes where matched, and canonical district and party spellings.

    Records are read once and repairs apply to aggregated rows, so the input counts and sums are preserved.
    """
    panel = materialise(aggregate_totals(records, *PANEL_KEYS))

    def count_records_by(key: str) -> DataFrame:
        return (
            panel.dropna(subset=[key])
            .groupBy(key)
            .agg(F.sum("n_records").alias("n_records"))
        )

    code_col = "contributor_province_code"
    province_mapping = match_provinces(
        count_records_by(code_col), province_codes
    ).select(code_col, "province_code")
    repaired_df = recode(panel, code_col, province_mapping, into=code_col)
    for label_col in ("electoral_district", "recipient_party"):
        label_mapping = canonicalise_spellings(
            count_records_by(label_col), label_col, "united"
        ).select(label_col, "united")
        repaired_df = recode(repaired_df, label_col, label_mapping, into=label_col)
    agg_exprs = [
        F.sum("n_records").alias("n_records"),
        total("amount").alias("monetary_amount"),
    ]
    return repaired_df.groupBy(*PANEL_KEYS).agg(*agg_exprs)


def _count_spellings(records: DataFrame, label_col: str) -> DataFrame:
    counts = (
        clean_records(records, label_col)
        .groupBy(label_col)
        .agg(F.count(label_col).alias("n_records"))
    )
    return counts.filter(F.col("n_records") > 0)


def province_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each province spelling to its official code, where a match exists."""
    inputs = Inputs(spark, data_dir)
    spellings = _count_spellings(inputs.records(), "contributor_province_code")
    matches = match_provinces(spellings, inputs.province_codes())
    return matches.select(
        "contributor_province_code", "province_code", "matched_by", "n_records"
    )


def district_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each district spelling to its most frequent variant, so that its panel rows can be merged."""
    spellings = _count_spellings(
        Inputs(spark, data_dir).records(), "electoral_district"
    )
    return canonicalise_spellings(spellings, "electoral_district", "canonical_district")


def repaired_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the panel with canonical spellings to reduce fragmented totals and unmatched join keys."""
    inputs = Inputs(spark, data_dir)
    return repair_panel(inputs.records(), inputs.province_codes())
