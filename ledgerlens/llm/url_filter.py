"""URL allowlist and blocklist filtering using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.literals import literal_array
from ledgerlens.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"
MAX_BROADCAST_BYTES = 2**25
BYTES_PER_RULE = 100

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SHAPE = "struct<labels: int, path_length: int, ends_in_slash: boolean>"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for `filter_urls` from a short list of (verdict, host, path) tuples."""
    rows = (
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in rules
    )
    rule_array = literal_array(
        rows, "struct<verdict: string, host: string, path: string>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rule_array))


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _with_url_hash(
    df: DataFrame, host: Column, path: Column, prefix_bytes: int
) -> DataFrame:
    """Add the SHA-256 `digest` of the host and path, and its leading bytes as a bigint `prefix`."""
    return df.withColumn(
        "digest", F.sha2(F.concat_ws("/", host, path), 256)
    ).withColumns(
        {
            "prefix": F.conv(F.substring("digest", 1, 2 * prefix_bytes), 16, 10).cast(
                "bigint"
            ),
            "digest": F.unhex("digest"),
        }
    )


def _profile_rules(rules: DataFrame) -> tuple[Column, int]:
    """Return the distinct rule shapes and the estimated total size of the rules in bytes.

    A shape is a host label count, a path length and a trailing-slash flag, so the number of shapes
    depends on the length of the rules, not on how many there are.
    """
    shape = F.struct(
        F.size(F.split("host", r"\.")), F.length("path"), F.col("path").endswith("/")
    )
    size = F.sum(F.octet_length("host") + F.octet_length("path") + BYTES_PER_RULE)
    sizes = dict(rules.groupBy(shape.cast(_SHAPE)).agg(size).collect())
    return literal_array((shape.asDict() for shape in sizes), _SHAPE), sum(
        sizes.values()
    )


def _expand_url_expressions(
    urls: DataFrame, shapes: Column, prefix_bytes: int
) -> DataFrame:
    """Explode each URL into one row per host suffix and path prefix that matches a rule shape."""

    def matches_shape(shape: Column) -> Column:
        ends_in_slash = F.left("path", shape.path_length).endswith("/")
        is_long_enough = (F.col("labels") >= shape.labels) & (
            F.length("path") >= shape.path_length
        )
        return is_long_enough & (ends_in_slash == shape.ends_in_slash)

    urls = urls.withColumn("labels", F.size(F.split("host", r"\.")))
    expanded = urls.withColumn("shape", F.explode(F.filter(shapes, matches_shape)))
    host_suffix = F.expr("substring_index(host, '.', -shape.labels)")
    return _with_url_hash(
        expanded, host_suffix, F.left("path", "shape.path_length"), prefix_bytes
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the matching `rule` and the `verdict` for every page.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased, and the
    path continues up to `?` or `#`. Both are empty if `url` is null or lacks `://`. Rows are
    evaluated independently, so null and duplicate ids pass through.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains when its path is a prefix
    of the URL path. The longest rule takes precedence, with ties broken by longer host and then
    block over allow. If no rule matches, `rule` is null and `verdict` is `default`. Rules with a
    missing host, a null path or a verdict other than allow or block are ignored.

    The join key is the first `prefix_bytes` (1 to 7) of a SHA-256 hash, and matches are verified
    against the full digest. The rules are broadcast if their measured size is small enough;
    otherwise the join is salted.
    """
    is_valid = (
        (F.col("host") != "")
        & F.isnotnull("path")
        & F.col("verdict").isin(ALLOW, BLOCK)
    )
    rules = rules.filter(is_valid).select(
        _ascii_lower("host").alias("host"), "path", "verdict"
    )
    shapes, size_bytes = _profile_rules(rules)
    rule_name = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule_name), F.length("host"), "verdict", rule_name.alias("rule")
    )
    hashed_rules = _with_url_hash(
        rules, F.col("host"), F.col("path"), prefix_bytes
    ).select("prefix", F.col("digest").alias("rule_digest"), precedence.alias("match"))

    url = F.coalesce("url", F.lit(""))
    urls = pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        # Salt to avoid skew when many pages share the same host and path.
        F.xxhash64("page_id").alias("spread"),
    )
    expressions = _expand_url_expressions(urls, shapes, prefix_bytes)
    if size_bytes <= MAX_BROADCAST_BYTES:
        candidates = expressions.join(F.broadcast(hashed_rules), "prefix")
    else:
        candidates = lookup(expressions, hashed_rules, "prefix", ["spread"], "inner")

    join_keys = ["host", "path", "spread"]
    verified = candidates.filter(F.col("digest") == F.col("rule_digest"))
    best_matches = verified.groupBy(join_keys).agg(F.max("match").alias("match"))
    verdict = F.coalesce("match.verdict", F.lit(default)).alias("verdict")
    return urls.join(best_matches, join_keys, "left").select(
        "page_id", "host", "path", "match.rule", verdict
    )
