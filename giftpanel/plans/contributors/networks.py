"""Entity resolution for contributors, and recipient similarity based on shared contributors."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.functions.money import total
from giftpanel.functions.text import postal_area
from giftpanel.operators.components import connected_components
from giftpanel.operators.joins import null_safe_join
from giftpanel.operators.overlap import find_most_similar_sets
from giftpanel.operators.similarity import find_edit_distance_edges
from giftpanel.plans.cleaning import CONTRIBUTOR_KEY, select_complete_gifts
from giftpanel.register import YEARLY_LIMIT
from giftpanel.runtime.workspace import materialise
from giftpanel.sources.inputs import Inputs


def link_contributors(records: DataFrame) -> DataFrame:
    """Resolve contributors to persons, each identified by its minimum (name, postal code) pair.

    Two contributors are linked by a typo (same postal code, names within edit distance 2) or an address
    change (same name and postal area), and links are transitive. Graph nodes are (postal area, name)
    pairs, so address changes need no edges.
    """
    contributors = materialise(
        select_complete_gifts(records, CONTRIBUTOR_KEY).distinct()
    )
    area = postal_area(F.col("postal_code"))
    node = _address_name_key(area, "contributor_name")
    typo_edges = find_edit_distance_edges(
        contributors, "postal_code", "contributor_name"
    )
    components = connected_components(
        typo_edges.select(node, _address_name_key(area, "other"))
    )

    members = null_safe_join(
        contributors.withColumn("node", node), components, ["node"], "left"
    ).select(*CONTRIBUTOR_KEY, F.coalesce("component", "node").alias("person"))
    persons = members.groupBy("person").agg(
        F.min(F.struct(*CONTRIBUTOR_KEY)).alias("least"),
        F.count("*").alias("n_members"),
    )
    return null_safe_join(members, persons, ["person"]).select(
        *CONTRIBUTOR_KEY,
        F.col("least.contributor_name").alias("person_name"),
        F.col("least.postal_code").alias("person_postal_code"),
        "n_members",
    )


def find_linked_contributors_over_limit(
    records: DataFrame, limit: Decimal
) -> DataFrame:
    """Find persons whose yearly net total to a party exceeds ``limit`` only after record linkage.

    ``n_contributors`` is the number of contributor keys they gave under. ``largest_amount`` is the highest
    total for any single key, which is within the limit.
    """
    group_keys = ["year", "recipient_party"]
    contributor_totals = (
        select_complete_gifts(records, [*CONTRIBUTOR_KEY, *group_keys, "amount"])
        .groupBy(*CONTRIBUTOR_KEY, *group_keys)
        .agg(total("amount").alias("given"))
    )
    linked = link_contributors(records).filter(F.col("n_members") > 1)
    by_person = null_safe_join(contributor_totals, linked, CONTRIBUTOR_KEY).groupBy(
        "person_name", "person_postal_code", *group_keys
    )
    person_totals = by_person.agg(
        F.count("*").alias("n_contributors"),
        total("given").alias("amount"),
        F.max("given").alias("largest_amount"),
    )
    return person_totals.filter(
        (F.col("amount") > limit) & (F.col("largest_amount") <= limit)
    )


def find_similar_recipients(records: DataFrame, n: int) -> DataFrame:
    """Find each recipient's ``n`` most similar recipients by contributor set, requiring at least two in common."""
    gifts = select_complete_gifts(records, ["recipient_id", *CONTRIBUTOR_KEY])
    recipient_contributors = gifts.select(
        "recipient_id", _address_name_key(F.col("postal_code"), "contributor_name")
    )
    return find_most_similar_sets(recipient_contributors, n).withColumnsRenamed(
        {"set": "recipient_id", "other": "other_recipient_id"}
    )


def _address_name_key(address: Column, name_col: str) -> Column:
    """Concatenate address and name into one key. Cleaned postal codes have no spaces, so keys cannot collide."""
    return F.concat(address, F.lit(" "), name_col)


def contributor_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the name and address variants that belong to the same person."""
    return link_contributors(Inputs(spark, data_dir).records())


def linked_limit_check(
    spark: SparkSession, data_dir: str, limit: Decimal = YEARLY_LIMIT
) -> DataFrame:
    """List persons who exceed the yearly limit only after their name and address variants are linked."""
    return find_linked_contributors_over_limit(Inputs(spark, data_dir).records(), limit)


def recipient_overlap(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For each recipient, find the other recipients with the highest contributor overlap."""
    return find_similar_recipients(Inputs(spark, data_dir).records(), n)
