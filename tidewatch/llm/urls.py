"""URL filter: pattern rules indexed by their rarest literal token.

Every rule is a regular expression with literal tokens that each match holds.
A rule is filed under the one of them that is rarest in the URLs at hand; the
tokens of a URL fetch the few rules that could match, and only those are run.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile("[0-9a-z]+")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """``verdict`` for URLs whose host and path match ``pattern``; ``tokens`` stand alone in every match."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    #: Site rules decide before content rules.
    site: bool = False


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host, its subdomains and the paths below a prefix, written ``host/prefix``."""
    host, _, prefix = site.partition("/")
    # A prefix can end inside a word of the path, so only tokens before its last separator stand alone.
    whole = host + "/" + prefix[: max((m.end() for m in re.finditer("[^0-9A-Za-z]", prefix)), default=0)]
    return UrlRule(site, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}/{re.escape(prefix)}", tuple(_TOKEN.findall(whole.lower())), True)


def word_rule(verdict: str, name: str, words: str) -> UrlRule:
    """A rule for URLs that hold all ``words`` next to each other as separate words."""
    parts = words.lower().split()
    return UrlRule(name, verdict, r"(?i)(?<![0-9a-z])" + "[-_.+/]".join(parts) + r"(?![0-9a-z])", tuple(parts))


#: Sites by decision.
SITES = [
    site_rule("block", "net/"),
    site_rule("allow", "example.net/en/"),
    site_rule("block", "example.com/de/"),
    site_rule("allow", "org/fr/"),
]

#: Words that mark pages without text worth learning from, by kind of page.
BLOCKED_WORDS = {
    "adult": ["porn", "porno", "xxx", "nsfw", "hentai", "escort", "escorts", "camgirls", "adult videos", "sex videos"],
    "gambling": ["casino", "casinos", "slots", "poker", "roulette", "sports betting", "online betting"],
    "spam": ["viagra", "cialis", "payday loans", "buy followers", "replica watches", "essay writing service", "cheap meds"],
    "account": ["login", "signin", "sign in", "signup", "logout", "my account", "forgot password", "reset password", "wp admin", "wp login"],
    "shop": ["add to cart", "cart", "checkout", "wishlist"],
    "advert": ["ads", "adserver", "doubleclick", "adclick", "banner ads", "popunder", "affiliate redirect"],
    "machine": ["cgi bin", "phpmyadmin", "xmlrpc", "wp json", "rss feed", "print preview"],
    "piracy": ["torrent", "torrents", "warez", "keygen", "cracked software", "nulled"],
}

RULES = SITES + [word_rule("block", kind, words) for kind, found in BLOCKED_WORDS.items() for words in found]


def url_parts(docs: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` (without query and fragment); both empty without ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    return docs.withColumn("path", F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)).withColumn(
        "host", F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), _UPPER, _LOWER)
    )


def token_counts(urls: DataFrame, tokens: list[str]) -> dict[str, int]:
    """In how many rows' host or path each of the given tokens occurs."""
    found = F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit("([0-9a-z]+)")))
    rows = urls.select(F.explode(F.array_intersect(found, F.array([F.lit(t) for t in tokens]))).alias("token"))
    return {r.token: r["count"] for r in rows.groupBy("token").count().collect()}


def index_rules(rules: list[UrlRule], counts: dict[str, int]) -> dict[str, list[tuple[int, UrlRule]]]:
    """Rules with their place in the list, under the rarest of their tokens."""
    index: dict[str, list[tuple[int, UrlRule]]] = {}
    for order, rule in enumerate(rules):
        index.setdefault(min(rule.tokens, key=lambda t: (counts.get(t, 0), t)), []).append((order, rule))
    return index


def filter_urls(pages: DataFrame, url_col: str = "url", rules: list[UrlRule] | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``reason`` and ``verdict`` (allow or block) to every row.

    Of the site rules that match, the one with the longest text decides and is
    named in ``rule``. Without any, the first matching content rule decides
    and gives the ``reason``; a URL that no rule matches is allowed, and so is
    a missing one. Columns of these names in the input are replaced.
    """
    chosen = RULES if rules is None else rules
    split = url_parts(pages, url_col)
    index = index_rules(chosen, token_counts(split, sorted({t for rule in chosen for t in rule.tokens})))

    @F.arrow_udf("struct<rule:string,reason:string,verdict:string>")
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        ready = {token: [(order, rule, re.compile(rule.pattern)) for order, rule in found] for token, found in index.items()}
        out = []
        for url in map(str.__add__, hosts.to_pylist(), paths.to_pylist()):
            fetched = [x for token in ready.keys() & set(_TOKEN.findall(url.lower())) for x in ready[token]]
            hits = [(not rule.site, -len(rule.name) if rule.site else 0, order, rule) for order, rule, pattern in fetched if pattern.search(url)]
            rule = min(hits)[-1] if hits else None
            out.append({"rule": rule.name if rule and rule.site else None, "reason": rule.name if rule and not rule.site else None, "verdict": rule.verdict if rule else "allow"})
        return pa.array(out, pa.struct([("rule", pa.string()), ("reason", pa.string()), ("verdict", pa.string())]))

    judged = split.withColumn("_judged", judge("host", "path"))
    return judged.withColumns({name: F.col(f"_judged.{name}") for name in ("rule", "reason", "verdict")}).drop("_judged")
