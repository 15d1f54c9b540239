"""URL classification using a small set of host and path rules and a blocklist of any size."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.bloom import MAX_BLOCKS, BloomFilter
from barcast.workspace import checkpoint_df

# Query parameters that track the visitor and do not change the page.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"

# Number of salt values per URL, to reduce skew in the blocklist join.
_NUM_SALTS = 256

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule for a ``path`` prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(
                f"A rule's verdict is allow or block, not {self.verdict!r}"
            )

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty without ``://``."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its canonical form, or return null if it has no host.

    Removes the scheme, user info, default port, ``www.``, trailing dot, repeated and trailing slashes, tracking
    parameters and fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?$", "")
    path = F.regexp_replace(url_path(url), r"/(?=/|$)", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` to a DataFrame with a ``url`` column.

    The longest matching rule takes precedence; ties go to the longer host, then to ``block``. If no rule matches, a
    page is blocked when its canonical URL equals that of a ``url`` in ``blocklist``. A Bloom filter of at most
    ``max_blocks`` blocks rules out most pages without a shuffle. Only candidate matches are shuffled into an exact
    hash join, so the filter's size does not affect the result.

    A null URL, or one without ``://``, has an empty host and path and is allowed; in the blocklist it is ignored.
    Duplicate pages are preserved and blocklist entries are deduplicated. Either table may be empty. Other columns pass
    through, except that the five new ones overwrite existing columns of the same name.
    """
    blocked_urls = checkpoint_df(
        blocklist.select(canonical_url(F.col("url")).alias("canonical"))
        .dropna()
        .distinct()
    )
    url = F.col("url")
    parsed_df = pages.drop("host", "path", "rule", "listed", "verdict").select(
        F.struct("*").alias("page"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        canonical_url(url).alias("canonical"),
    )
    flagged_df = BloomFilter.of(blocked_urls, "canonical", max_blocks=max_blocks).mark(
        parsed_df, "canonical"
    )
    unlisted_df = flagged_df.filter("NOT possible").withColumn("listed", F.lit(False))
    checked_df = unlisted_df.unionByName(
        _verify_blocklist_hits(flagged_df.filter("possible"), blocked_urls)
    )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
    )
    rule_exprs = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in reversed(sorted_rules)
    ]
    decision = F.coalesce(
        *rule_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    verdict = F.coalesce(
        decision.verdict, F.when(F.col("listed"), "block").otherwise("allow")
    )
    return checked_df.select(
        "page.*",
        "host",
        "path",
        decision.rule.alias("rule"),
        verdict.alias("verdict"),
        "listed",
    )


def _verify_blocklist_hits(hits: DataFrame, blocked_urls: DataFrame) -> DataFrame:
    """Add ``listed`` with an exact join, salted to reduce skew. Each distinct URL and salt is looked up once."""
    hits = hits.withColumn(
        "salt", F.pmod(F.xxhash64(F.to_json("page")), F.lit(_NUM_SALTS))
    )
    keys_df = hits.select("canonical", "salt").distinct()
    matched_df = keys_df.join(
        blocked_urls.hint("shuffle_hash"), "canonical", "left_semi"
    ).withColumn("listed", F.lit(True))
    return (
        hits.join(matched_df.hint("shuffle_hash"), ["canonical", "salt"], "left")
        .fillna({"listed": False})
        .drop("salt")
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), _URL_PARTS_PATTERN, group_index
    )
