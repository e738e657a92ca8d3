"""Allow or block pages by URL, using a curated rule list first and then rules mined from labelled URLs."""

from __future__ import annotations

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queuecast.operators.distribution import with_columns_evaluated_once, join_dimension
from queuecast.sources.tables import empty_table
from queuecast.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
MINED_RULE_SCHEMA = "terms array<array<string>>, verdict string, confidence double, n_urls long, rarest_term array<string>"


@dataclass(frozen=True)
class MiningSettings:
    """Minimum support (fraction of labelled URLs), URL count and confidence required of a mined rule."""

    min_support: float = 0.01
    min_urls: int = 5
    min_confidence: float = 0.95


def filter_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    labels: DataFrame | None = None,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` for each page.

    A row of ``listed_rules`` (``host``, ``path``, ``verdict``) matches its host and all subdomains by path prefix.
    The longest match wins and is reported in ``rule``; ties prefer the longer host, then blocking. Unmatched pages
    use the matching mined rule with the highest confidence, and are allowed if there is none. Rules are mined from
    ``labels`` (``url``, ``verdict``), which defaults to the pages matched by a listed rule.

    A URL that is null or lacks ``://`` has an empty host and path and no tokens, and is allowed.
    """
    url = F.col("url").cast("string")
    parsed_urls = pages.select(
        F.col("page_id").cast("long"),
        url,
        _extract_host(url).alias("host"),
        _extract_path(url).alias("path"),
    )
    parsed_urls = materialize(
        parsed_urls.withColumn("row_id", F.monotonically_increasing_id()), "addresses"
    )
    listed_verdicts = materialize(
        parsed_urls.join(
            _match_longest_listed_rule(parsed_urls, listed_rules), "row_id", "left"
        ),
        "listed-verdicts",
    )
    mined_rules = mine_rules(listed_verdicts if labels is None else labels, settings)
    return listed_verdicts.join(
        _match_best_mined_rule(listed_verdicts.filter(F.isnull("rule")), mined_rules),
        "row_id",
        "left",
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "best.verdict", F.lit(ALLOW)).alias("verdict"),
        F.array_join("best.tokens", " & ").alias("mined_rule"),
        "best.confidence",
    )


def create_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build a DataFrame of listed rules from a small mapping such as ``{"example.org/ads/": "block"}``."""
    if unknown := set(verdicts.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"unknown verdicts: {sorted(unknown)}")
    entries = F.create_map(
        *(F.lit(part) for entry in verdicts.items() for part in entry)
    ).cast("map<string,string>")
    rules = spark.range(1, numPartitions=1).select(
        F.explode(entries).alias("rule", "verdict")
    )
    return rules.select(
        F.substring_index("rule", "/", 1).alias("host"),
        F.regexp_extract("rule", "(?s)/.*", 0).alias("path"),
        "verdict",
    )


def mine_rules(
    labels: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine ``terms`` => ``verdict`` association rules from distinct labelled URLs with FP-growth, ignoring null labels.

    A rule combines any number of a URL's fields and words, and is pruned unless it has higher confidence than every
    rule with one term removed. Three optimisations reduce the search space without losing rules. Tokens below the
    minimum support are dropped. Tokens that occur in exactly the same URLs are merged into one *term*, which matches
    any of them. A term that determines the verdict by itself gets its own basket, since adding terms cannot raise
    its confidence.
    """
    labelled = labels.select("url", "verdict").filter(
        F.col("verdict").isin(ALLOW, BLOCK) & F.col("url").contains("://")
    )
    examples = labelled.distinct().withColumn(
        "example", F.monotonically_increasing_id()
    )
    examples = materialize(
        examples.withColumn("tokens", url_tokens(F.col("url"))).drop("url"),
        "labelled-urls",
    )
    min_urls = max(
        settings.min_urls, math.ceil(settings.min_support * examples.count()), 1
    )
    occurrences = examples.select(
        "example", "verdict", F.explode("tokens").alias("token")
    )
    terms = materialize(_find_frequent_terms(occurrences, min_urls), "url-terms")

    items = join_dimension(occurrences, terms.select("token", "is_decisive"), "token")
    per_basket = items.groupBy(
        "example", "verdict", F.when(F.col("is_decisive"), F.col("token"))
    )
    baskets = per_basket.agg(
        F.array_append(F.collect_list("token"), F.col("verdict")).alias("items")
    )
    baskets = materialize(baskets.select("items"), "url-baskets")
    if not (n_baskets := baskets.count()):
        return empty_table(labels.sparkSession, StructType.fromDDL(MINED_RULE_SCHEMA))
    model = FPGrowth(
        minSupport=(min_urls - 0.5) / n_baskets, minConfidence=settings.min_confidence
    ).fit(baskets)
    rules = model.associationRules.select(
        F.sort_array("antecedent").alias("tokens"),
        F.col("consequent")[0].alias("verdict"),
        "confidence",
        F.round(F.col("support") * n_baskets).cast("long").alias("n_urls"),
    )
    rules = materialize(rules.filter(F.col("verdict").isin(ALLOW, BLOCK)), "url-rules")
    rule_terms = join_dimension(
        _drop_redundant_rules(rules).withColumn("token", F.explode("tokens")),
        terms,
        "token",
    )
    expanded_rules = rule_terms.groupBy(rules.columns).agg(
        F.sort_array(F.collect_list("term")).alias("terms"),
        F.min_by("term", F.struct("frequency", "token")).alias("rarest_term"),
    )
    return materialize(
        expanded_rules.select(StructType.fromDDL(MINED_RULE_SCHEMA).names),
        "url-rule-index",
    )


def url_tokens(url: Column) -> Column:
    """Tokenise a URL into the ``name=value`` field and word tokens that mined rules match on."""
    return F.concat(_fields(url), _extract_word_tokens(url))


def _extract_host(url: Column) -> Column:
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH, 1))


def _extract_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH, 2)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _fields(url: Column) -> Column:
    host = _extract_host(url)
    path = _ascii_lower(_extract_path(url))
    values = {
        "suffix": F.substring_index(host, ".", -1),
        "domain": F.substring_index(host, ".", -2),
        "host": host,
        "folder": F.regexp_extract(path, "^/([^/]+)/", 1),
        "extension": F.regexp_extract(path, r"\.([a-z0-9]+)$", 1),
    }
    tokens = (
        F.when(value != "", F.concat(F.lit(f"{name}="), value))
        for name, value in values.items()
    )
    return F.array_compact(F.array(*tokens))


def _extract_word_tokens(url: Column) -> Column:
    after_scheme = _ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)://(.*)", 1)
    )
    words = F.array_distinct(F.regexp_extract_all(after_scheme, F.lit(r"\p{L}+"), 0))
    return F.transform(words, lambda word: F.concat(F.lit("word="), word))


def _match_longest_listed_rule(
    parsed_urls: DataFrame, listed_rules: DataFrame
) -> DataFrame:
    """Find the longest matching rule by joining on host suffixes, up to the depth of the deepest listed host."""
    rules = listed_rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        _ascii_lower(F.col("host")).alias("suffix"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    max_depth = rules.agg(F.max(F.regexp_count("suffix", F.lit(r"\.")))).first()[0] or 0
    suffixes = F.array(
        *(
            F.substring_index("host", ".", -n_labels)
            for n_labels in range(1, max_depth + 2)
        )
    )
    by_suffix = parsed_urls.select(
        "row_id", "path", F.explode(F.array_distinct(suffixes)).alias("suffix")
    )
    matches = join_dimension(
        by_suffix.filter(F.col("suffix") != ""), rules, "suffix"
    ).filter(F.startswith("path", "prefix"))
    rule = F.concat("suffix", "prefix")
    best_match = F.max(
        F.struct(F.length(rule), F.length("suffix"), "verdict", rule.alias("rule"))
    ).alias("best")
    return (
        matches.groupBy("row_id")
        .agg(best_match)
        .select("row_id", "best.rule", "best.verdict")
    )


def _find_frequent_terms(occurrences: DataFrame, min_urls: int) -> DataFrame:
    """Group frequent tokens that occur in the same set of URLs into a ``term``, represented by its first ``token``."""
    token_stats = occurrences.groupBy("token").agg(
        F.count("*").alias("frequency"),
        F.bit_xor(F.xxhash64("example")).alias("urls_digest"),
        (F.count_if(F.col("verdict") == BLOCK) % F.count("*") == 0).alias(
            "is_decisive"
        ),
    )
    by_url_set = token_stats.filter(F.col("frequency") >= min_urls).groupBy(
        "frequency", "urls_digest", "is_decisive"
    )
    return by_url_set.agg(
        F.min("token").alias("token"),
        F.sort_array(F.collect_list("token")).alias("term"),
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    leave_one_out = rules.withColumn("omitted", F.explode("tokens"))
    leave_one_out = leave_one_out.withColumn(
        "rest", F.array_except("tokens", F.array("omitted"))
    )
    subrules = rules.select(
        F.col("tokens").alias("rest"), "verdict", F.col("confidence").alias("simpler")
    )
    with_subrules = leave_one_out.join(subrules, ["rest", "verdict"], "left").fillna(
        0.0, "simpler"
    )
    with_best_subrule = with_subrules.groupBy(rules.columns).agg(
        F.max("simpler").alias("simpler")
    )
    return with_best_subrule.filter(F.col("confidence") > F.col("simpler")).drop(
        "simpler"
    )


def _match_best_mined_rule(parsed_urls: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Find candidate rules in an inverted index keyed by each rule's rarest term, then check their remaining terms."""
    inverted_index = materialize(
        mined_rules.withColumn("token", F.explode("rarest_term")).drop("rarest_term"),
        "url-rule-postings",
    )
    tokenised = with_columns_evaluated_once(
        parsed_urls, present=url_tokens(F.col("url"))
    )
    probes = tokenised.select("row_id", "present", F.explode("present").alias("token"))
    matched_tokens = F.transform(
        "terms", lambda term: F.array_max(F.array_intersect(term, "present"))
    )
    candidates = with_columns_evaluated_once(
        join_dimension(probes, inverted_index, "token"),
        tokens=F.sort_array(matched_tokens),
    )
    best_match = F.max(F.struct("confidence", "n_urls", "verdict", "tokens")).alias(
        "best"
    )
    return (
        candidates.filter(F.forall("tokens", lambda token: token.isNotNull()))
        .groupBy("row_id")
        .agg(best_match)
    )
