"""URL allow and block rules, matched by hash prefix as in Safe Browsing lists.

Each URL is expanded into *lookup expressions*: every host suffix combined with every path prefix. These
are equi-joined to the rules on the first four bytes of their SHA-256 digest. Candidates are verified
against the full digest, and the longest matching rule applies. Only built-in DataFrame functions are used.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendprint.cluster import materialise
from spendprint.columns import require_columns
from spendprint.llm.documents import ascii_lower
from spendprint.operators.joins import skew_aware_join

ALLOW, BLOCK = "allow", "block"
RULE_COLUMNS = ("verdict", "host", "path")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rule table for :func:`apply_url_rules` from a short list of ``(verdict, host, path)`` tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1, numPartitions=1).select(
        F.inline(
            rows.cast(
                f"array<struct<{', '.join(f'{name} string' for name in RULE_COLUMNS)}>>"
            )
        )
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Match ``pages`` against ``rules``, adding or overwriting ``host``, ``path``, ``rule`` and ``verdict``.

    The host runs from the first ``://`` in ``url`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path follows it up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns and can be any size. A rule matches its host
    and all subdomains when its path is a prefix of the URL path. A null path matches every path; a rule
    with a null verdict, or a null or empty host, matches nothing. The longest rule takes precedence, then
    the longer host, then block over allow. If no rule matches, ``rule`` is null and the verdict is
    ``default``. Duplicate pages are preserved, and empty input gives an empty result.
    """
    require_columns(pages, ["url"], "The page table")
    require_columns(rules, RULE_COLUMNS, "The rule table")
    hashed_rules = materialise(_hash_rules(rules, prefix_bytes))
    label_counts, path_lengths = hashed_rules.agg(
        F.collect_set("labels"), F.collect_set("path_length")
    ).first()

    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed_pages = pages.withColumns({"host": ascii_lower(host), "path": path}).drop(
        "rule", "verdict"
    )
    # Truncate URLs to the longest host suffix and path prefix in any rule, so a hot site is expanded only once.
    stems = parsed_pages.select(
        F.struct("*").alias("page"),
        F.substring_index("host", ".", -max(label_counts, default=0)).alias(
            "host_stem"
        ),
        F.substring("path", 1, max(path_lengths, default=0)).alias("path_stem"),
    )
    stem_keys = ["host_stem", "path_stem"]
    expressions = _build_lookup_expressions(
        stems.select(*stem_keys).distinct(), label_counts, path_lengths
    )
    hits = skew_aware_join(
        expressions.withColumn("prefix", _prefix("digest", prefix_bytes)),
        hashed_rules,
        ["prefix"],
        "inner",
    )
    matches = (
        hits.where(F.col("digest") == F.col("rule_digest"))
        .groupBy(*stem_keys)
        .agg(F.max("claim").alias("claim"))
    )
    verdicts = materialise(matches.select(*stem_keys, "claim.rule", "claim.verdict"))
    return skew_aware_join(stems, verdicts, stem_keys).select(
        "page.*", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Hash the rules and deduplicate to one row per expression. The greatest ``claim`` takes precedence."""
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    verdict = F.col("verdict")
    validated_verdict = F.when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(
        F.raise_error(
            F.concat(F.lit(f"A verdict must be {ALLOW} or {BLOCK}, not "), verdict)
        )
    )
    precedence = F.struct(
        F.length(F.concat(host, path)).alias("length"),
        F.length(host).alias("host_length"),
        (verdict == BLOCK).alias("blocks"),
        validated_verdict.alias("verdict"),
        F.concat(host, path).alias("rule"),
    )
    return (
        rules.where((F.col("host") != "") & verdict.isNotNull())
        .groupBy(
            _digest(host, path).alias("rule_digest"),
            F.size(F.split("host", r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
        )
        .agg(F.max(precedence).alias("claim"))
        .withColumn("prefix", _prefix("rule_digest", prefix_bytes))
    )


def _build_lookup_expressions(
    stems: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Hash each combination of host suffix and path prefix, limited to the lengths that occur in the rules."""
    labels, lengths = (
        F.lit(sorted(sizes)).cast("array<int>")
        for sizes in (label_counts, path_lengths)
    )
    suffixes = F.transform(
        labels,
        lambda n: F.call_function(
            "substring_index", F.col("host_stem"), F.lit("."), -n
        ),
    )
    prefixes = F.transform(lengths, lambda n: F.left("path_stem", n))
    return (
        stems.withColumn("host", F.explode(F.array_distinct(suffixes)))
        .withColumn("path", F.explode(F.array_distinct(prefixes)))
        .select(*stems.columns, _digest(F.col("host"), F.col("path")).alias("digest"))
    )


def _digest(host: Column, path: Column) -> Column:
    # "?" is a safe delimiter because it cannot appear in a URL's host or path.
    return F.unhex(F.sha2(F.concat(host, F.lit("?"), path), 256))


def _prefix(digest_col: str, prefix_bytes: int) -> Column:
    return F.substring(digest_col, 1, prefix_bytes)
