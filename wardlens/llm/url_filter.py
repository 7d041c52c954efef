"""URL filtering with allow and block rules, using a token index to avoid a cross join of rules and URLs.

Each rule is indexed by the rarest token that a matching URL must contain. Joining on a URL's tokens
yields a few candidate rules, and only their regular expressions are evaluated. Rules are stored in
a DataFrame, so there can be millions.

A pattern is a host, optionally followed by a path: `example.org`, `org/`, `example.org/docs/`. It matches
that host and all its subdomains, if the URL's path and query start with the pattern's path. `*` is a wildcard
within the host or after it, and a trailing `$` anchors the end. Only hosts are case-insensitive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    struct,
    substring_index,
    when,
)

from wardlens.llm.columns import ascii_lower, null_to_empty, split_url
from wardlens.llm.staging import stage_to_storage
from wardlens.operators.skew import join_dimension, skew_join

ALLOW, BLOCK = "allow", "block"

_ADDRESS, _WINNER = "_address", "_winner"

# Marks the end of a normalised URL. It cannot occur earlier, since fragments are stripped.
_URL_END_MARKER = "#"

# Added to every URL's tokens. Used as the index key for rules that have no complete token.
_MATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to `pages` (page_id, url), replacing columns of those names.

    `rules` has a `pattern`, a `verdict` and optionally a `priority`. Matching rules take precedence by highest
    priority, then longest pattern, then block over allow. If no rule matches, `rule` is null and the
    verdict is `default`.

    A null URL, or one without `://`, has an empty host and path. A URL without a host matches no rule and is
    blocked. Rows are evaluated independently, regardless of id. Rules are deduplicated, and those with no pattern
    or with a verdict other than allow or block are ignored. Either table may be empty.
    """
    host, path, query = split_url(null_to_empty("url"))
    parsed = pages.withColumns(
        {
            "host": host,
            "path": path,
            _ADDRESS: concat(host, path, query, lit(_URL_END_MARKER)),
        }
    )
    distinct_urls = stage_to_storage(
        parsed.where(col("host") != "").select(_ADDRESS).distinct()
    )
    token_array = regexp_extract_all(ascii_lower(col(_ADDRESS)), lit("[a-z0-9]+"), 0)
    url_tokens = distinct_urls.select(
        _ADDRESS,
        explode(array_union(token_array, lit([_MATCH_ALL_TOKEN]))).alias("token"),
    )

    precedence = struct("priority", length("pattern"), "verdict", "pattern")
    best_matches = (
        join_dimension(
            url_tokens, index_rules(rules, url_tokens), "token", spread_by=_ADDRESS
        )
        .where(regexp_like(_ADDRESS, "regex"))
        .groupBy(_ADDRESS)
        .agg(F.max(precedence).alias(_WINNER))
    )
    best_match = col(_WINNER)
    fallback_verdict = when(col("host") == "", BLOCK).otherwise(default)
    return (
        skew_join(parsed, best_matches, _ADDRESS, "left", spread_by="page_id")
        .withColumns(
            {
                "rule": best_match["pattern"],
                "verdict": coalesce(best_match["verdict"], fallback_verdict),
            }
        )
        .drop(_ADDRESS, _WINNER)
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each valid rule with its `regex`, keyed by its least frequent `token` across URLs and rules."""
    priority = coalesce("priority", lit(0)) if "priority" in rules.columns else lit(0)
    valid_rules = rules.where(
        (col("pattern") != "") & col("verdict").isin(ALLOW, BLOCK)
    )
    host = ascii_lower(substring_index("pattern", "/", 1))
    path = regexp_replace(
        regexp_extract("pattern", "(?s)/.*", 0), r"\$\z", _URL_END_MARKER
    )
    rule_tokens = valid_rules.select(
        "pattern",
        "verdict",
        priority.alias("priority"),
        _build_rule_regex(host, path).alias("regex"),
        explode(_extract_complete_tokens(host, path)).alias("token"),
    )
    frequencies = (
        url_tokens.select("token")
        .union(rule_tokens.select("token"))
        .groupBy("token")
        .count()
    )
    return stage_to_storage(
        skew_join(rule_tokens, frequencies, "token", spread_by="pattern")
        .groupBy("pattern", "verdict", "priority", "regex")
        .agg(F.min(struct("count", "token"))["token"].alias("token"))
    )


def _extract_complete_tokens(host: Column, path: Column) -> Column:
    """Extract a pattern's alphanumeric tokens, skipping possibly partial ones next to a `*` or an unanchored end."""
    pattern = concat(host, when(path == "", "/").otherwise(ascii_lower(path)))
    tokens = regexp_extract_all(pattern, lit("(?<![a-z0-9*])[a-z0-9]++(?=[^*])"), 0)
    return when(size(tokens) > 0, array_distinct(tokens)).otherwise(
        lit([_MATCH_ALL_TOKEN])
    )


def _build_rule_regex(host: Column, path: Column) -> Column:
    def escape_punctuation(part: Column) -> Column:
        return regexp_replace(part, r"[\p{Punct}&&[^*]]", r"\\$0")

    # After the host, atomic groups match each literal at its first occurrence to avoid backtracking on long URLs.
    return concat(
        lit(r"(?s)^(?:[^/?#]*\.)?"),
        regexp_replace(escape_punctuation(host), r"\*+", "[^/?#]*"),
        lit("(?=[/?#])"),
        regexp_replace(escape_punctuation(path), r"\*+([^*]*)", "(?>.*?$1)"),
    )
