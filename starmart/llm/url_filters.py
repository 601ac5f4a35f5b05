"""URL filters whose blocks follow redirects and canonical links to every alias of an address."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.components import connected_components

#: Into how many parts the URLs of one host are dealt.
PARTS = 16


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL column; both empty without ``://``."""
    parts = "://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, group), F.lit("")) for group in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def address(url: str) -> Column:
    """What a URL asks its server for: host, path and query, without scheme and fragment; NULL without ``://``."""
    host, path = host_and_path(url)
    return F.when(F.instr(url, "://") > 0, F.concat(host, path, F.regexp_extract(url, r"://[^?#]*(\?[^#]*)?", 1)))


def declared_links(pages: DataFrame) -> DataFrame:
    """Canonical links and page redirects in ``html``, as ``source`` and ``target`` URLs."""
    canonical = F.regexp_extract("html", r"""(?i)<link\s(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(
        "html", r"""(?i)<meta\s(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    host, path = host_and_path("url")
    to = F.col("target")
    full = (F.when(to.contains("://"), to).when(to.startswith("//"), F.concat(F.lit("http:"), to))
            .when(to.startswith("/"), F.concat(F.lit("http://"), host, to))
            .otherwise(F.concat(F.lit("http://"), host, F.regexp_extract(F.concat(path, F.lit("/")), "^(.*?/)[^/]*/?$", 1), to)))
    return pages.select("url", F.explode(F.array(canonical, refresh)).alias("target")).where("target <> ''") \
        .select(F.col("url").alias("source"), full.alias("target"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` with the ``host`` and ``path`` of ``url``, and the ``rule`` that fits best with its ``decision``.

    ``rules`` has ``rule``, a host and the path's beginning such as
    ``example.com/shop/``, and ``decision``, ``allow`` or ``block``.  A rule
    fits its host and all subdomains; the longest wins (ties: the longer
    host, then ``allow``).
    """
    own = rules.select("rule", "decision", F.substring_index("rule", "/", 1).alias("end"),
                       F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)").alias("start"))
    labels = own.agg(F.max(F.size(F.split("end", r"\."))).alias("most")).first()["most"] or 0
    host, path = host_and_path("url")
    parsed = urls.withColumns({"host": host, "path": path})
    # Each host is compared with rules for as many of its last labels as any rule names.
    ends = F.expr(f"transform(sequence(1, least({max(labels, 1)}, size(split(host, '[.]')))), k -> substring_index(host, '.', -k))")
    rank = F.struct((-F.length("rule")).alias("shorter"), (-F.length("end")).alias("host_shorter"), "decision", "rule", "start")
    known = parsed.select("host").distinct().select("host", F.explode(ends).alias("end")).join(own, "end") \
        .groupBy("host").agg(F.array_sort(F.collect_set(rank)).alias("fitting"))
    best = F.get(F.filter("fitting", lambda r: F.startswith(F.col("path"), r["start"])), F.lit(0))
    # A host with a large share of the URLs is dealt to many tasks, each with its own copy of the host's rules.
    known = known.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    parsed = parsed.withColumn("part", F.pmod(F.hash("url"), F.lit(PARTS)))
    return parsed.join(known, ["host", "part"], "left").withColumn("best", best).select(
        *urls.columns, "host", "path", F.col("best.rule").alias("rule"), F.col("best.decision").alias("decision"))


def judge_urls(urls: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and a ``verdict``, ``allow`` or ``block``.

    A URL that a rule of its own fits takes that rule's decision (see
    :func:`match_rules`).  Any other URL follows its aliases: all addresses
    connected with it by ``links`` (``source`` and ``target`` URLs, in any
    direction and number of steps).  It is blocked if a rule blocks one of
    them and none is explicitly allowed.  URLs that differ in scheme or
    fragment only are one address.  NULL URLs and rows without any decision
    are allowed; repeated rows are judged alike; an empty table gives no rows.
    """
    judged = match_rules(urls.withColumn("address", address("url")), rules)
    aliases = connected_components(links.select(address("source").alias("a"), address("target").alias("b")))
    # The smallest address of a set isn't listed as a node of its own.
    nodes = aliases.unionByName(aliases.select(F.col("root").alias("node"), "root").distinct())
    decided = match_rules(nodes.withColumn("url", F.concat(F.lit("http://"), "node")), rules).where("decision IS NOT NULL")
    blocked = decided.groupBy("root").agg(F.min("decision").alias("first")).where("first = 'block'")
    reached = nodes.join(blocked, "root", "left_semi").select(F.col("node").alias("address"), F.lit("block").alias("inherited"))
    verdict = F.coalesce("decision", "inherited", F.lit("allow"))
    return judged.join(reached, "address", "left").select(*urls.columns, "host", "path", "rule", verdict.alias("verdict"))


def rule_table(spark: SparkSession, rules: dict[str, str]) -> DataFrame:
    """A short rule list as a table for :func:`judge_urls`."""
    pairs = [F.struct(F.lit(rule).alias("rule"), F.lit(decision).alias("decision")) for rule, decision in rules.items()]
    return spark.range(1).select(F.inline(F.array(*pairs)))
