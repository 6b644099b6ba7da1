"""Block lists for urls that also reach a page's aliases.

A rule names a host and the start of a path; it fits the host and its subdomains,
and the longest fitting rule decides. Urls that redirect to each other or name the
same canonical address are one resource: connected components over these links carry a
block decision to every alias. An explicit allow rule for a url takes precedence over
what its aliases carry; a url with neither rule nor blocked alias is allowed.

Null urls and urls without ``://`` have an empty host and path, fit no rule and have no
aliases. Null or empty pages have no links. Repeated rows get equal results. Relative links
start from the page's own folder, as in a browser; links to other schemes than web pages
(``mailto:`` and the like) join nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.llm.components import connected_components
from weighbridge.sources.tables import read_table

# Verdict, host, path.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path; both empty where the url has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(F.regexp_extract(rest, r"(?s)^[^?#]*", 0), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^[^/]*", 0)
    return F.translate(host, ASCII_UPPER, ASCII_LOWER), F.substring(rest, F.length(host) + 1, F.length(rest))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """A struct of the longest fitting rule and its verdict, or null."""
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
            for verdict, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*fits)


def address(url: Column) -> Column:
    """A url without scheme and fragment, as the node that links refer to."""
    host, path = host_and_path(url)
    return F.when(host != "", F.concat(host, path, F.regexp_extract(url, r"\?[^#]*", 0)))


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps carried out; steps above the top stay at the top."""
    parts = F.split(F.substring(path, 2, F.length(path)), "/", -1)
    ends = F.when(F.element_at(parts, -1).isin(".", ".."), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    kept = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: (
        F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(part == ".", done).otherwise(F.concat(done, F.array(part)))))
    return F.concat(F.lit("/"), F.array_join(F.concat(kept, ends), "/"))


def resolved(link: Column, url: Column) -> Column:
    """The whole url that ``link`` means on the page at ``url``; null for other schemes than web pages."""
    host, path = host_and_path(url)
    step, query = F.regexp_extract(link, r"(?s)^[^?#]*", 0), F.regexp_extract(link, r"(?s)\?[^#]*", 0)
    query = F.when((step == "") & ~link.startswith("?"), F.regexp_extract(url, r"\?[^#]*", 0)).otherwise(query)
    folder = F.coalesce(F.nullif(F.regexp_extract(path, r"(?s)^.*/", 0), F.lit("")), F.lit("/"))
    whole_path = (F.when(step == "", path).when(step.startswith("/"), _without_dots(step))
                  .otherwise(_without_dots(F.concat(folder, step))))
    return (F.when(F.regexp_like(link, F.lit("(?i)^https?://")), link)
            .when(F.regexp_like(link, F.lit("^[A-Za-z][A-Za-z0-9+.-]*:")), F.lit(None))
            .when(link.startswith("//"), F.concat(F.lit("http:"), link))
            .otherwise(F.concat(F.lit("http://"), host, whole_path, query)))


def alias_links(pages: DataFrame) -> DataFrame:
    """Pairs of addresses joined by a redirect or a canonical link."""
    found = pages.select("url", F.explode(F.array(
        F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))).alias("target")).where("target <> ''")
    target = F.replace("target", F.lit("&amp;"), F.lit("&"))
    return found.select(address(F.col("url")).alias("a"), address(resolved(target, F.col("url"))).alias("b"))


def judge(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page."""
    rooted = connected_components(links)
    members = rooted.unionByName(rooted.select(F.col("root").alias("node"), "root")).distinct()
    node_host, node_path = host_and_path(F.concat(F.lit("://"), F.col("node")))
    blocked = (members.where(fitting_rule(node_host, node_path, rules)["verdict"] == "block")
               .select("root").distinct())
    aliases = members.join(blocked, "root").select("node", F.lit("block").alias("carried"))
    host, path = host_and_path(F.col("url"))
    judged = (pages.select("page_id", address(F.col("url")).alias("node"), host.alias("host"), path.alias("path"))
              .withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)))
    return judged.join(aliases, "node", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "carried", F.lit("allow")).alias("verdict"))


def run_url_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's url, with aliases read from the pages' own links."""
    pages = read_table(spark, data_dir, "pages")
    return judge(pages, alias_links(pages))
