"""Allow and block pages by rules on their address, and pass block decisions on to other addresses of the same page.

A page that redirects to another address, or names it as its canonical one, is
that page under another name.  Addresses tied in this way form groups, found as
connected components.  A page that no rule fits is blocked if a rule blocks any
address of its group.  A rule that allows a page always stands, whatever its group.

All steps are column expressions, joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallspark.llm.components import connected_components

#: Verdict, host, and what the path must start with.
Rule = tuple[str, str, str]

PAGE_RULES: tuple[Rule, ...] = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

_CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\bcontent\s*=\s*[\"']?[^\"'>]*?\burl\s*=\s*([^\"'\s>]+)"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty if there is none."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """A page's address without scheme and fragment; null if the url has no host."""
    rest = F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^#]*)", 1)
    return F.when(host_of(url) != "", F.concat(host_of(url), F.when(rest == "", "/").otherwise(rest)))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Number of the rule that fits best, or null: the longest, and of equally long ones one that allows."""
    order = sorted(range(len(rules)), key=lambda i: (-len(rules[i][1] + rules[i][2]), rules[i][0] != "allow", i))
    best = F.lit(None).cast("int")
    for i in reversed(order):
        _, name, start = rules[i]
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        best = F.when(fits, F.lit(i)).otherwise(best)
    return best


def page_links(pages: DataFrame) -> DataFrame:
    """``a`` and ``b``: each page's address and the one that it redirects to or names as canonical."""
    found = pages.select(
        address_of(F.col("url")).alias("a"),
        host_of(F.col("url")).alias("host"),
        F.explode(F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1))).alias("to"),
    ).where("to <> '' and a is not null")
    full = (
        F.when(F.col("to").contains("://"), F.col("to"))
        .when(F.col("to").startswith("//"), F.concat(F.lit("http:"), "to"))
        .when(F.col("to").startswith("/"), F.concat(F.lit("http://"), "host", "to"))
        .otherwise(F.concat(F.lit("http://"), F.regexp_extract("a", r"(?s)\A([^?]*/)", 1), "to"))
    )
    return found.select("a", address_of(full).alias("b")).where("b is not null")


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule`` (as ``host/path``, else null) and ``verdict``.

    ``links`` are edges ``a``-``b`` between addresses, from ``page_links`` or a redirect
    log.  Pages without a rule and without a blocked alias are allowed, null and
    malformed urls among them.  Input columns named like a new one are replaced.
    """
    new = ("host", "path", "rule", "verdict")
    judged = pages.drop(*new, "_rule", "_address")
    judged = judged.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    judged = judged.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    names = F.array(*[F.lit(host + path) for _, host, path in rules]) if rules else F.array(F.lit(""))
    blocks = F.array(*[F.lit(verdict == "block") for verdict, _, _ in rules]) if rules else F.array(F.lit(False))
    judged = judged.withColumns(
        {"rule": F.get(names, F.col("_rule")), "_block": F.get(blocks, F.col("_rule")), "_address": address_of(F.col("url"))}
    )
    # The rule of an address holds for its group even where the page itself is not among the rows.
    groups = connected_components(links)
    url = F.concat(F.lit("http://"), "node")
    own = F.get(blocks, matching_rule(host_of(url), path_of(url), rules))
    blocked = groups.withColumn("own", own).where("own").select("component").distinct()
    aliases = groups.join(blocked, "component").select(F.col("node").alias("_address"), F.lit(True).alias("_alias"))
    verdict = F.when(F.coalesce("_block", "_alias", F.lit(False)), "block").otherwise("allow")
    return judged.join(aliases, "_address", "left").withColumn("verdict", verdict).drop("_rule", "_block", "_alias", "_address")


def page_verdicts(pages: DataFrame, rules: Sequence[Rule] = PAGE_RULES) -> DataFrame:
    """The verdict on every page, with the rule that decided it."""
    judged = judge_urls(pages.select("page_id", "url"), page_links(pages), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")
