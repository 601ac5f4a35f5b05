"""Customer accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.sources.tables import read_source


def same_person(accounts: DataFrame) -> DataFrame:
    """One row per ``customer_id``: the person behind it and how many accounts the person has.

    ``accounts`` has ``customer_id`` and ``email``, with every value an
    account ever had.  Accounts that share an email, letter case aside, are one
    person, and so are accounts linked through others; the smallest
    ``customer_id`` names the person.  A blank or NULL email links nobody, a
    row without ``customer_id`` is no account.

    An email ties each of its accounts to the smallest one, so an email that
    very many accounts share adds one link per account, not one per pair.
    """
    known = accounts.where(F.col("customer_id").isNotNull()).select("customer_id", F.lower("email").alias("email"))
    ids = known.select("customer_id").distinct()
    used = known.where(F.trim("email") != "").distinct()
    first = used.groupBy("email").agg(F.min("customer_id").alias("b"))
    links = used.join(first, "email").where("customer_id <> b").select(F.col("customer_id").alias("a"), "b")
    roots = connected_components(links)
    persons = ids.join(roots, F.col("customer_id") == F.col("node"), "left") \
        .select("customer_id", F.coalesce("root", "customer_id").alias("person_id"))
    sizes = persons.groupBy("person_id").agg(F.count("*").alias("accounts"))
    return persons.join(sizes, "person_id").select("customer_id", "person_id", "accounts")


def resolve_customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The person behind each customer account, from the emails of all extracts."""
    return same_person(read_source(spark, source_dir, "customer_extracts"))


RESOLVE_CUSTOMER_IDENTITIES_SQL = """
WITH RECURSIVE used AS (SELECT DISTINCT customer_id, lower(email) AS email FROM customer_extracts
                        WHERE trim(email, ' ') <> ''),
links AS (SELECT DISTINCT x.customer_id AS a, y.customer_id AS b FROM used x JOIN used y USING (email)),
reach AS (SELECT DISTINCT customer_id, customer_id AS other FROM customer_extracts
          UNION SELECT r.customer_id, l.b FROM reach r JOIN links l ON l.a = r.other)
SELECT customer_id, min(other) AS person_id, count(*) AS accounts FROM reach GROUP BY customer_id
"""
