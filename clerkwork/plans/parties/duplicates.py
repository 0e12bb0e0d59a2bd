"""Detect duplicate parties by tax number, connected components and fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.functions import tax_numbers as tax
from clerkwork.functions.mail import extract_addresses
from clerkwork.operators.components import connected_components
from clerkwork.operators.joins import lookup_join, many_to_many_join
from clerkwork.operators.rows import with_columns_once
from clerkwork.operators.scratch import materialize, materialize_all
from clerkwork.operators.similarity import set_similarity_join

NAME_SIMILARITY_THRESHOLD = 0.8


def _party_key() -> Column:
    return F.concat_ws(":", "party_type", "party_id").alias("party")


def _with_tax_number(parties: DataFrame) -> DataFrame:
    """Add ``country_code`` and ``tax_number``; the latter is null if unusable as a match key."""
    cleaned = with_columns_once(
        parties,
        country_code=tax.country_code("country_db"),
        cleaned=tax.clean_tax_number("association_no"),
    )
    match_key = tax.tax_number_match_key(F.col("country_code"), F.col("cleaned"))
    return with_columns_once(cleaned, tax_number=match_key)


def find_shared_tax_numbers(parties: DataFrame) -> DataFrame:
    """Return tax numbers shared by multiple parties in the same country."""
    party_companies = (
        _with_tax_number(parties)
        .where("tax_number IS NOT NULL")
        .select("*", F.posexplode_outer("companies").alias("position", "company"))
        .withColumn("counted_type", F.expr("if(position > 0, NULL, party_type)"))
    )
    return (
        party_companies.groupBy("country_code", "tax_number")
        .agg(
            F.expr("count_if(counted_type = 'CUSTOMER') AS customers"),
            F.expr("count_if(counted_type = 'SUPPLIER') AS suppliers"),
            F.count_distinct("company").alias("companies"),
            F.min("party_name").alias("first_name"),
            F.count("counted_type").alias("parties"),
        )
        .where("parties > 1")
        .drop("parties")
    )


def cluster_parties(parties: DataFrame) -> DataFrame:
    """Assign each party to a connected component based on shared tax numbers and email addresses.

    Parties that share an identifier are linked to the one with the lowest key (a star topology)
    rather than pairwise, so the edge count stays linear even for a widely shared address.
    """
    contacts = F.upper(F.array_join("comm_methods.comm_value", " "))
    # Email addresses contain no spaces, so they cannot collide with a tax key.
    tax_key = F.concat("country_code", F.lit(" "), "tax_number")
    link_key = F.explode(F.array_append(extract_addresses(contacts), tax_key)).alias(
        "link"
    )
    party_links = materialize(
        _with_tax_number(parties)
        .select(_party_key(), link_key)
        .where("link IS NOT NULL")
    )
    hubs = party_links.groupBy("link").agg(
        F.min("party").alias("hub"), F.max("party").alias("last")
    )
    edges = lookup_join(
        party_links, hubs.where("hub <> last"), ["link"], spread_by=["party"]
    )

    members = connected_components(edges.select("party", "hub")).toDF(
        "party", "cluster_id"
    )
    sizes = members.groupBy("cluster_id").agg((F.count("*") + 1).alias("cluster_size"))
    roots = sizes.withColumn("party", F.col("cluster_id"))
    clustered = lookup_join(
        members, sizes, ["cluster_id"], spread_by=["party"]
    ).unionByName(roots)
    return (
        parties.select("party_type", "party_id", _party_key())
        .join(clustered, "party", "left")
        .selectExpr(
            "party_type",
            "party_id",
            "coalesce(cluster_id, party) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )


def find_name_matches(
    parties: DataFrame, threshold: float = NAME_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return same-country party pairs whose name trigram similarity meets ``threshold``.

    Normalized names are deduplicated first, so each is compared once however many parties share it.
    """
    normalized = with_columns_once(
        parties,
        block=tax.country_code("country_db"),
        spelling=F.lower(F.regexp_replace("party_name", r"[^\p{L}\p{Nd}]+", "")),
    ).where("block IS NOT NULL AND length(spelling) >= 3")
    distinct_names = materialize(
        normalized.groupBy("block", "spelling")
        .agg(F.count("*").alias("bearers"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    trigrams = F.array_distinct(
        F.regexp_extract_all("spelling", F.lit("(?=(...))."), 1)
    )
    fuzzy_matches = set_similarity_join(
        distinct_names.withColumn("tokens", trigrams), threshold
    )
    exact_matches = distinct_names.where("bearers > 1").select(
        "set_id", "set_id", F.lit(1.0)
    )

    with_set_ids = lookup_join(
        normalized, distinct_names, ["block", "spelling"], spread_by=["party_id"]
    )
    matches, party_set_ids = materialize_all(
        fuzzy_matches.union(exact_matches), with_set_ids.select("set_id", _party_key())
    )
    left_joined = many_to_many_join(
        matches, party_set_ids.toDF("left_id", "left_party"), ["left_id"]
    )
    pairs = many_to_many_join(
        left_joined, party_set_ids.toDF("right_id", "right_party"), ["right_id"]
    )
    return pairs.where("left_id <> right_id OR left_party < right_party").select(
        F.least("left_party", "right_party").alias("party_a"),
        F.greatest("left_party", "right_party").alias("party_b"),
        "similarity",
    )
