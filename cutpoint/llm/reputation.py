"""URL filter by host reputation, with fixed rules that take precedence.

A host's share of good pages is estimated from its labelled pages by empirical
Bayes: few labels leave it near the share of its registered domain, whose own
estimate leans on its suffix, and that on all pages.  How strongly each level
leans on the next is fitted to how much shares differ between its members.  A
host is blocked only when even the upper bound of its estimate is low.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutpoint.sources.shared import materialize


@dataclass(frozen=True)
class Rule:
    """Allows or blocks urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: str) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://`` or url."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://`` or url."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str) -> Column:
    at = F.instr(F.col(url), "://")
    return F.when(at > 0, F.substr(F.col(url), at + 3)).otherwise(F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The rule with the longest text that fits, as a struct of rule and verdict; null when none does."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


#: Suffixes of two parts under which countries register domains, such as co.uk or com.br, or else the last part.
_SUFFIX = r"(?:(?:ac|co|com|edu|go|gob|gov|ltd|me|ne|net|nom|or|org|plc|sch)\.(?:ar|au|br|cn|co|hk|id|il|in|jp|ke|kr|mx|my|ng|nz|pe|ph|pk|sg|th|tr|tw|ua|uk|vn|za)|[^.]+)$"
_ADDRESS = r"^\d+(?:\.\d+){3}$"


def suffix_of(host: Column) -> Column:
    """The part of a host under which domains are registered; empty for a numeric address."""
    return F.regexp_extract(_without_port(host), rf"{_ADDRESS}|(?:^|\.)({_SUFFIX})", 1)


def domain_of(host: Column) -> Column:
    """The registered domain of a host: its suffix and the part before it; a numeric address is its own."""
    return F.regexp_extract(_without_port(host), rf"{_ADDRESS}|(?:[^.]+\.)?{_SUFFIX}", 0)


def _without_port(host: Column) -> Column:
    return F.regexp_replace(host, r":\d*$", "")


def _strength(level: DataFrame) -> float:
    """How many labels the share ``above`` counts for, by the method of moments over members with labels."""
    share = F.col("above")
    spread = (F.col("good") - F.col("n") * share) ** 2 / (F.col("n") * F.greatest(share * (1 - share), F.lit(1e-6)))
    excess = level.where("n > 0").agg(F.try_divide(F.sum(spread) - F.count("*"), F.sum(F.col("n") - 1))).first()[0]
    # Members that differ no more than by chance lean on the level above as hard as allowed.
    return min(max(1 / max(excess or 0.0, 1e-4) - 1, 1.0), 10_000.0)


def _shrunk(level: DataFrame) -> DataFrame:
    """Posterior mean and variance of each member's share, given those ``above`` it; written, for it is used again."""
    level = materialize(level)
    strength = _strength(level)
    labels = F.col("n") + strength
    level = level.withColumn("mean", (F.col("good") + strength * F.col("above")) / labels)
    own = F.col("mean") * (1 - F.col("mean")) / (labels + 1)
    return level.withColumn("variance", own + (strength / labels) ** 2 * F.col("variance_above"))


def host_reputation(outcomes: DataFrame, hosts: DataFrame | None = None, z: float = 1.645) -> DataFrame:
    """Reputation of every host in ``outcomes`` (host, good 0/1; rows with a missing value are ignored) and ``hosts`` (host).

    Returns host, n labels, good labels, mean and upper bound (one-sided 95% by
    default) of the posterior share of good pages.  A host without labels takes
    both from the nearest level that has some; what is uncertain there widens
    its bound.  Rows are counted per host before anything else is done, so a
    host with very many pages is one row.
    """
    rows = outcomes.where("host is not null and good is not null").select("host", F.col("good").cast("long").alias("good"), F.lit(1).alias("n"))
    if hosts is not None:
        rows = rows.union(hosts.where("host is not null").select("host", F.lit(0).cast("long"), F.lit(0)))
    counts = [F.sum("good").alias("good"), F.sum("n").alias("n")]
    hosts = rows.groupBy("host").agg(*counts)
    hosts = materialize(hosts.withColumns({"domain": domain_of(F.col("host")), "suffix": suffix_of(F.col("host"))}))
    domains = materialize(hosts.groupBy("domain", "suffix").agg(*counts))
    suffixes = materialize(domains.groupBy("suffix").agg(*counts))
    good, n = suffixes.agg(F.coalesce(F.sum("good"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    # Before any label, every share of all pages is as likely as another.
    share = (good + 1) / (n + 2)
    suffixes = _shrunk(suffixes.withColumns({"above": F.lit(share), "variance_above": F.lit(share * (1 - share) / (n + 3))}))
    above = [F.col("mean").alias("above"), F.col("variance").alias("variance_above")]
    domains = _shrunk(domains.join(suffixes.select("suffix", *above), "suffix"))
    hosts = _shrunk(hosts.join(domains.select("domain", *above), "domain"))
    return hosts.select("host", "n", "good", "mean", F.least(F.col("mean") + z * F.sqrt("variance"), F.lit(1.0)).alias("upper"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], least_share: float = 0.5) -> DataFrame:
    """Allow or block every row of ``pages`` (page_id, url; other columns ignored).

    Returns page_id, host, path, rule (null when none fits), verdict, and the
    reputation's upper bound, which hosts without labels take from their
    domain, suffix or all pages.  A host is blocked when that bound is below
    ``least_share``.
    """
    parsed = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    known = host_reputation(outcomes, parsed.select("host")).select("host", "upper")
    judged = parsed.join(known, "host", "left").withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_host = F.when(F.col("upper") < least_share, F.lit("block")).otherwise(F.lit("allow"))
    return judged.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce(F.col("_rule.verdict"), by_host).alias("verdict"), F.col("upper").alias("reputation_bound"))
