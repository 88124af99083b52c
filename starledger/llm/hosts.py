"""URL parsing and count rollups by host, domain and public suffix."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.texts import ascii_lower, text_or_empty
from starledger.operators.joins import lookup
from starledger.sources.scratch import materialize

# Common multi-label public suffixes. For any other host, the suffix is its last label.
PUBLIC_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "com.au",
        "net.au",
        "org.au",
        "co.nz",
        "co.za",
    ),
    *(
        "co.in",
        "co.jp",
        "co.kr",
        "com.cn",
        "com.tw",
        "com.tr",
        "com.ar",
        "com.br",
        "com.mx",
    ),
    *("blogspot.com", "github.io"),
)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return ascii_lower(F.regexp_extract(text_or_empty(url), "://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from after the host up to `?` or `#`; empty if there is no `://`."""
    return F.regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def last_labels(host: Column | str, count: Column | int) -> Column:
    """Return the last `count` labels of a host, stripping any user info, port or trailing dot."""
    labels = F.split(F.regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", ""), r"\.")
    num_labels = F.least(F.lit(count), F.size(labels))
    return F.array_join(F.slice(labels, -num_labels, num_labels), ".")


def sum_by_host_level(
    df: DataFrame, num_counts: int, public_suffixes: Collection[str] = PUBLIC_SUFFIXES
) -> DataFrame:
    """Sum `counts`, an array of length `num_counts`, element-wise by `host`, domain and suffix.

    Returns one row per host: `host`, `domain`, `suffix`, and a `<level>_counts` column for each.
    Each level is rolled up from the one below. An IPv4 address is its own domain and suffix.
    """

    def sum_counts(level_df: DataFrame, keys: list[str], column: str) -> DataFrame:
        sums = F.array(*(F.sum(F.col(column)[index]) for index in range(num_counts)))
        return level_df.groupBy(*keys).agg(sums.alias(f"{keys[0]}_counts"))

    depth = F.lit(1)
    for num_labels in sorted({suffix.count(".") + 1 for suffix in public_suffixes}):
        depth = F.when(
            last_labels("host", num_labels).isin(*public_suffixes), num_labels
        ).otherwise(depth)
    depth = F.when(F.col("host").rlike(r"^[0-9.]+(:[0-9]*)?$"), 4).otherwise(depth)
    parent_cols = {
        "domain": last_labels("host", depth + 1),
        "suffix": last_labels("host", depth),
    }

    hosts = materialize(
        sum_counts(df, ["host"], "counts").withColumns(parent_cols), "hosts"
    )
    domains = materialize(
        sum_counts(hosts, ["domain", "suffix"], "host_counts"), "domains"
    )
    suffixes = sum_counts(domains, ["suffix"], "domain_counts")
    domains = materialize(
        lookup(domains, suffixes, ["suffix"], spread_by="domain"), "domains"
    )
    return lookup(hosts, domains, ["domain", "suffix"], spread_by="host")
