"""Judging web addresses by written rules and by the reputation of their hosts."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from libvault.session import saved

# Second-level labels under which names are registered in country domains.
SHARED_SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "net", "org")


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased.

    A null address, or one without ``://``, has an empty host and path.
    """
    host = F.regexp_extract(_rest(url), r"^([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, else null.

    A rule is written ``host/path``. It fits its host and all subdomains of it, if
    the address's path starts with the rule's. Rules are a short written list.
    """
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, path_start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + path_start)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def registered_domain(host: Column) -> Column:
    """The last two labels of a host, or three below names such as ``co.uk``."""
    shared = "|".join(SHARED_SECOND_LEVELS)
    return F.regexp_extract(host, rf"((?:[^.]+\.)?(?:(?:{shared})\.[a-z]{{2}}|[^.]+))$", 1)


def domain_suffix(host: Column) -> Column:
    """What the registered domain ends in: its labels after the first."""
    return F.regexp_replace(registered_domain(host), r"^[^.]+\.", "")


def _shrunk(table: DataFrame, level: str, prior: Column, least_weight: float = 2.0) -> DataFrame:
    """Add ``<level>_rate``: the share of bad pages, drawn towards ``prior``.

    ``table`` has ``n`` and ``bad`` per group. The prior's weight, in pages, is the
    moment estimate of a beta-binomial: groups that differ little from each other
    get a heavy prior, and groups that differ much a light one.
    """
    known = table.filter("n > 1").withColumn("p", prior)
    spread = F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("p"), 2))
    chance = F.sum(F.col("p") * (1 - F.col("p")))
    pages = F.sum(F.col("n") * F.col("p") * (1 - F.col("p")))
    row = known.agg(spread.alias("spread"), chance.alias("chance"), pages.alias("pages")).first()
    weight = 1000.0
    if row.spread is not None and row.pages and row.spread > row.chance:
        # spread = chance + rho * (pages - chance), and weight = 1 / rho - 1.
        rho = min(1.0, (row.spread - row.chance) / max(row.pages - row.chance, 1e-9))
        weight = min(1000.0, max(least_weight, 1 / max(rho, 1e-9) - 1))
    rate = (F.col("bad") + F.lit(weight) * prior) / (F.col("n") + F.lit(weight))
    return table.withColumn(f"{level}_rate", rate).withColumn(f"{level}_weight", F.lit(weight))


def host_reputation(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Posterior share of bad pages of every host in ``pages``.

    ``pages`` has ``page_id`` and ``host``, ``outcomes`` has ``page_id`` and ``bad`` (0 or
    1). Hosts are shrunk towards their registered domain, domains towards their
    suffix, and suffixes towards the overall share, so a host without labelled
    pages gets its domain's rate. Returns ``host``, ``n``, ``bad``, ``rate`` and
    ``lower``, about the tenth percentile of the posterior.
    """
    labelled = outcomes.filter("bad is not null").groupBy("page_id").agg(F.max("bad").alias("was_bad"))
    hosts = saved(pages.select("page_id", "host").join(labelled, "page_id", "left").groupBy("host")
                  .agg(F.count("was_bad").alias("n"), F.coalesce(F.sum("was_bad"), F.lit(0)).alias("bad"))
                  .withColumn("domain", registered_domain(F.col("host")))
                  .withColumn("suffix", domain_suffix(F.col("host"))), "hosts")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = F.lit((float(total.bad or 0) + 1) / (float(total.n or 0) + 2))
    counts = (F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*counts), "suffix", overall).select("suffix", "suffix_rate")
    domains = _shrunk(hosts.groupBy("domain", "suffix").agg(*counts).join(suffixes, "suffix"),
                      "domain", F.col("suffix_rate")).select("domain", "domain_rate")
    judged = _shrunk(hosts.join(domains, "domain"), "host", F.col("domain_rate"))
    spread = F.sqrt(F.col("host_rate") * (1 - F.col("host_rate")) / (F.col("n") + F.col("host_weight") + 1))
    return judged.select("host", "n", "bad", F.col("host_rate").alias("rate"),
                         F.greatest(F.lit(0.0), F.col("host_rate") - F.lit(1.2816) * spread).alias("lower"))


def judge_urls(pages: DataFrame, rules: dict[str, str], outcomes: DataFrame,
               most_bad: float = 0.5) -> DataFrame:
    """Allow or block the address of every row of ``pages`` (``page_id``, ``url``).

    The longest rule that fits decides. Without one, the address is blocked if its
    host's share of bad pages is above ``most_bad`` with nine tenths certainty.
    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``lower``. Null and
    malformed addresses share the empty host; repeated rows are judged alike.
    """
    parts = pages.select("page_id", url_host(F.col("url").cast("string")).alias("host"),
                         url_path(F.col("url").cast("string")).alias("path"))
    reputation = host_reputation(parts, outcomes).select("host", "lower")
    verdict = F.when(F.col("lower") > most_bad, "block").otherwise("allow")
    for rule, ruled in rules.items():
        verdict = F.when(F.col("rule") == rule, ruled).otherwise(verdict)
    return (parts.join(reputation, "host")
            .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("verdict", verdict)
            .select("page_id", "host", "path", "rule", "verdict", "lower"))


def _longest_piece(pieces: Column) -> Column:
    longest = F.array_max(F.transform(pieces, lambda p: F.struct(F.length(p).alias("n"), p.alias("p"))))
    return F.xxhash64(F.when(longest["n"] >= 40, longest["p"]))


def outcomes_from_documents(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(page_id, bad) of pages whose longest paragraph is that of a labelled document.

    A page is bad if such a document is toxic or of low quality. Paragraphs under
    40 characters say too little and are left out.
    """
    bad = F.greatest(F.coalesce("toxic", F.lit(0)), 1 - F.coalesce("quality", F.lit(1)))
    lines = F.transform(F.split("text", "\n"), F.trim)
    known = (docs.filter(F.length("text") >= 40).select("doc_id", _longest_piece(lines).alias("key"))
             .join(labels.select("doc_id", bad.alias("bad")), "doc_id")
             .groupBy("key").agg(F.max("bad").alias("bad")))
    text = F.regexp_replace("html", "<[^>]*>", "\n")
    for name, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(name), F.lit(char))
    shown = pages.filter(F.length("html") >= 40).select(
        "page_id", _longest_piece(F.transform(F.split(text, "\n"), F.trim)).alias("key"))
    return shown.join(known.filter(F.col("key") != F.xxhash64(F.lit(None).cast("string"))), "key").select("page_id", "bad")
