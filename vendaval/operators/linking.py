"""Record linkage for businesses that have different ids but appear to share an owner."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.functions.tax_id import valid_tax_id
from vendaval.functions.text import extract_digits, strip
from vendaval.operators.components import CHUNK_EDGES, connected_components
from vendaval.operators.conform import normalize_headers
from vendaval.operators.joins import skew_safe_join
from vendaval.operators.ordering import deduplicate_keep_first
from vendaval.runtime.scratch import materialize_and_cleanup, materialize

MIN_PHONE_DIGITS = 8


def link_businesses(
    raw_businesses: DataFrame, chunk_edges: int = CHUNK_EDGES
) -> DataFrame:
    """Group businesses that are transitively linked by a shared tax id, e-mail or phone.

    Returns `(business_id, grupo_id, tamanho)`, where `grupo_id` is the group's earliest business.
    Records that share a value are linked only to the first of them, which keeps the edge count
    linear: an accountant's address on a million records produces a million edges.
    """
    build_groups = partial(_build_linked_groups, raw_businesses, chunk_edges)
    return materialize_and_cleanup(raw_businesses.sparkSession, build_groups, "linked")


def _build_linked_groups(raw_businesses: DataFrame, chunk_edges: int) -> DataFrame:
    email = F.lower(strip("email"))
    phone = extract_digits("telefone")
    contacts = F.array(
        valid_tax_id("cnpj"),
        F.when(email.contains("@"), email),
        F.when(F.length(phone) >= MIN_PHONE_DIGITS, phone),
    )
    deduplicated = deduplicate_keep_first(
        normalize_headers(raw_businesses), "business_id"
    )
    businesses = materialize(
        deduplicated.select("seq", "business_id", contacts.alias("contacts"))
    )

    business_contacts = businesses.selectExpr(
        "seq AS a", "posexplode(contacts) AS (kind, contact)"
    ).dropna()
    shared_contacts = (
        business_contacts.groupBy("kind", "contact")
        .agg(F.min("a").alias("b"), F.count("*").alias("users"))
        .filter("users > 1")
    )
    edges = skew_safe_join(
        business_contacts, shared_contacts, ["kind", "contact"], spread_by="a"
    )
    labels = connected_components(edges, chunk_edges).withColumnRenamed("node", "seq")

    members = businesses.select("seq", "business_id").join(labels, "seq", "left")
    groups = materialize(
        members.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(
            F.min_by("business_id", "seq").alias("earliest"), F.count("*").alias("size")
        ),
        "groups",
    )
    return skew_safe_join(
        members, groups, "component", "left", spread_by="seq"
    ).selectExpr(
        "business_id",
        "coalesce(earliest, business_id) AS grupo_id",
        "coalesce(size, 1) AS tamanho",
    )
