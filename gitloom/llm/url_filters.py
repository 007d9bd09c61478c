"""Judge web addresses by rules and, where no rule fits, by the company they keep.

Each address belongs to a path template of its host, in which segments that vary
from page to page are wildcards. Templates form a tree: all hosts, a host, and
every folder below it down to the whole template. Each page that was fetched is
an example, good or poor by measures of its own text; of a page without content
only a rule's verdict is known. A branch whose share of poor examples does not
differ significantly from that of the branch above is merged with it; otherwise
it stands for itself, smoothed towards the branch above. Addresses of a mostly
poor branch are blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gitloom.llm.quality_rules import LEAST_WORDS, MOST_REPEATED_PERCENT, let, repeated_words, words_of
from gitloom.llm.shared import saved, table

#: (verdict, host, start of the path); a rule also covers the host's subdomains.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Segments that vary: with a digit, or longer than names of folders are.
VARIES = r"[^/]*[0-9][^/]*|[^/]{25,}"
#: Parts of a page that are not text: scripts, styles, menus, comments and tags.
MARKUP = r"(?is)<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
#: Words of a good page that have a letter, at least.
LEAST_LETTERED_PERCENT = 70
#: Weight of the branch above, in examples.
SMOOTHING = 5.0
#: Deviations at which a branch differs from the one above.
DIFFERS = 2.0
#: Share of poor examples from which a branch is blocked.
BLOCKED = 0.8

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _UPPER.lower())
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        rule = F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, rule).otherwise(found)
    return found


def template(path: Column) -> Column:
    """The path's segments, with ``*`` for those that vary."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(segments, lambda s: F.when(s.rlike(f"^(?:{VARIES})$"), "*").otherwise(s))


def poor_page(html: Column) -> Column:
    """Whether a page's text is short, repeats itself or is mostly symbols; null without content."""

    def poor(words: Column) -> Column:
        n = F.size(words)
        lettered = F.size(F.filter(words, lambda w: w.rlike(r"\p{L}")))
        repeated = let(F.transform(words, lambda w: F.xxhash64(w)), repeated_words)
        return (
            (n < LEAST_WORDS)
            | (100 * lettered < LEAST_LETTERED_PERCENT * n)
            | (100 * repeated > MOST_REPEATED_PERCENT * n)
        )

    return F.when(html.isNotNull(), let(words_of(F.regexp_replace(html, MARKUP, " ")), poor))


def _purity(n: Column, poor: Column, above: Column) -> Column:
    """A branch's share of poor examples, given that of the branch above."""
    some = F.greatest(n, F.lit(1))
    deviation = F.sqrt(above * (1 - above) / some) + 1 / (2 * some)
    alike = F.abs(poor / some - above) <= DIFFERS * deviation
    return F.when((n == 0) | alike, above).otherwise((poor + SMOOTHING * above) / (n + SMOOTHING))


def template_purities(urls: DataFrame) -> DataFrame:
    """(host, template, purity) for each template of ``urls`` (host, template, poor or null)."""
    examples = (F.count("poor").alias("n"), F.count(F.when(F.col("poor"), 1)).alias("n_poor"))
    leaves = saved(urls.groupBy("host", "template").agg(*examples), "templates")
    n, poor = leaves.agg(F.sum("n"), F.sum("n_poor")).first()
    # Not above a half: a host without examples isn't blocked for what others do.
    everywhere = F.lit(min(0.5, (poor or 0) / (n or 1)))

    # A branch is named by hashes of all segments down to it, so a path costs one short row a level.
    leaves = saved(leaves.withColumn("leaf", F.monotonically_increasing_id()), "numbered-templates")
    segments = leaves.select("leaf", "host", "n", "n_poor", F.posexplode(F.concat(F.array(F.lit("")), "template")).alias("level", "segment"))
    down = Window.partitionBy("leaf").orderBy("level").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    name = [F.bit_xor(F.xxhash64(F.lit(salt), "level", "segment")).over(down) for salt in (1, 2)]
    levels = segments.withColumn("branch", F.struct(*name)).drop("segment")
    branches = levels.groupBy("host", "branch").agg(F.sum("n").alias("n"), F.sum("n_poor").alias("n_poor"))
    way = F.sort_array(F.collect_list(F.struct("level", "n", "n_poor")))
    ways = (
        levels.select("leaf", "host", "level", "branch").join(branches, ["host", "branch"]).groupBy("leaf").agg(way.alias("way"))
    )
    purity = F.aggregate("way", everywhere, lambda above, b: _purity(b["n"], b["n_poor"], above))
    return leaves.join(ways, "leaf").select("host", "template", purity.alias("purity"))


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Verdict on each row of ``pages`` (page_id, url, and html if fetched).

    Returns page_id, host, path, rule, verdict and purity, the template's share of poor pages.

    ``rule`` is null where none fits; the verdict is then that of the template's
    branch. Rows that repeat are judged alike; an address without a host belongs
    to the empty host.
    """
    host, path = host_and_path(F.col("url"))
    poor = poor_page(F.col("html")) if "html" in pages.columns else F.lit(None).cast("boolean")
    urls = pages.select("page_id", host.alias("host"), path.alias("path"), poor.alias("poor"))
    urls = urls.withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    urls = urls.select("page_id", "host", "path", "poor", "found.*", template(F.col("path")).alias("template"))
    examples = urls.select("host", "template", F.coalesce("poor", F.col("verdict") == "block").alias("poor"))
    purities = saved(template_purities(examples), "purities")
    judged = F.when(F.col("purity") >= BLOCKED, "block").otherwise("allow")
    return urls.join(purities, ["host", "template"]).select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"), "purity"
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's address may be crawled."""
    return judge_urls(table(spark, sf_dir, "pages").select("page_id", "url", "html"))
