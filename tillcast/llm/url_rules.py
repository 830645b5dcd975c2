"""Judging page addresses by block and allow rules that also hold for an address's aliases."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.components import connected_components
from tillcast.session import cut_lineage

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TAG = re.compile(r"<(?:link|meta)\b[^>]*>", re.I)
_ATTRIBUTE = re.compile(r"""([a-z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_REFRESH = re.compile(r"""^\s*[\d.]+\s*[;,]\s*url\s*=\s*['"]?([^'"]+)""", re.I)


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to `?` or `#`; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null.

    A rule is (verdict, "host/path"). It fits its host and all subdomains, where the path starts with its own.
    `rules` is a short list that is written into the expression. Of two equal rules, the first counts.
    """
    if not rules:
        return F.lit(None).cast("struct<rule:string,verdict:string>")
    parts = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, rest = rule.partition("/")
        parts.append(F.struct(*(F.lit(v).alias(k) for k, v in (("host", name), ("path", slash + rest), ("rule", rule), ("verdict", verdict)))))
    fits = F.filter(F.array(*parts), lambda r: ((host == r["host"]) | F.endswith(host, F.concat(F.lit("."), r["host"]))) & F.startswith(path, r["path"]))
    return F.get(F.transform(fits, lambda r: F.struct(r["rule"].alias("rule"), r["verdict"].alias("verdict"))), F.lit(0))


def page_aliases(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The addresses (url, alias) that pages name as their canonical address or redirect to."""

    @F.pandas_udf("array<string>")
    def named(urls: pd.Series, pages: pd.Series) -> pd.Series:
        return pd.Series([_named(u, h) for u, h in zip(urls, pages, strict=True)], dtype=object)

    hinted = F.lower(F.col(html_col)).rlike("canonical|http-equiv")
    found = pages.where(F.col(url_col).isNotNull() & hinted).select(F.col(url_col).alias("url"), F.explode(named(url_col, html_col)).alias("alias"))
    return found.where("url <> alias")


def _named(url: str, html: str) -> list[str]:
    out = []
    for tag in _TAG.findall(html):
        has = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(tag)}
        target = None
        if "canonical" in has.get("rel", "").lower().split():
            target = has.get("href")
        elif has.get("http-equiv", "").lower() == "refresh" and (m := _REFRESH.match(has.get("content", ""))):
            target = m[1]
        if target:
            try:
                out.append(urljoin(url, target.strip()))
            except ValueError:  # not an address
                pass
    return out


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], aliases: DataFrame | None = None,
    id_col: str = "page_id", url_col: str = "url",
) -> DataFrame:
    """Judge every page by the longest rule that fits its address, or else by its aliases.

    `aliases` has pairs (url, alias) of addresses that redirect to each other or share a canonical address. Pages
    without a rule are blocked if any address that they are joined with, through any number of steps, is blocked and
    none is explicitly allowed; else they are allowed. Addresses that differ in scheme or fragment only are one.

    Returns one row per row of `pages`: (id_col, host, path, rule, verdict). A null address, or one without `://`, has
    an empty host and path, no rule and no aliases, and is allowed. Other columns are not read.
    """
    host, path = F.col("host"), F.col("path")
    judged = (
        pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
        .withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url")), "node": _node(F.col("url"))})
        .withColumn("own", fitting_rule(host, path, rules)).drop("url")
    )
    blocked = F.lit(False)
    if aliases is not None:
        pairs = cut_lineage(aliases.select("url", "alias").distinct())
        edges = pairs.select(_node(F.col("url")).alias("a"), _node(F.col("alias")).alias("b")).where("a is not null and b is not null")
        members = cut_lineage(connected_components(edges))
        addresses = pairs.select("url").union(pairs.select("alias")).distinct()
        own = fitting_rule(host_of(F.col("url")), path_of(F.col("url")), rules)["verdict"]
        marks = addresses.select(_node(F.col("url")).alias("id"), own.alias("verdict")).where("verdict is not null")
        parts = (
            cut_lineage(marks).join(members, "id").groupBy("component_id")
            .agg(F.bool_or(F.col("verdict") == "block").alias("block"), F.bool_or(F.col("verdict") == "allow").alias("allow"))
            .where("block and not allow")
        )
        bad = cut_lineage(members.join(parts, "component_id").select(F.col("id").alias("node"), F.lit(True).alias("blocked")))
        judged = judged.join(bad, "node", "left")
        blocked = F.coalesce("blocked", F.lit(False))
    verdict = F.coalesce(F.col("own.verdict"), F.when(blocked, "block").otherwise("allow"))
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("own.rule").alias("rule"), verdict.alias("verdict"))


def _node(url: Column) -> Column:
    """A 64-bit name of an address without its scheme and fragment; null if it has no host."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(host_of(url) != "", F.xxhash64(host_of(url), path_of(url), query))
