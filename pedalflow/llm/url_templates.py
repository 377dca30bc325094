"""Accept or reject page addresses by the path templates of their hosts, in DataFrame operations alone.

Rules name hosts and paths to allow or block. The addresses they decide also
teach the rest: the paths of each host form a tree in which segments that vary
become wildcards, branches with the same behaviour are merged, and a template
is rejected when the labelled addresses under it are almost all blocked.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.scratch import saved
from pedalflow.storage import read_input

#: (verdict, host, start of the path). A rule covers subdomains; the longest that fits decides.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: Levels of the tree; what lies deeper shares the template of its level.
LEVELS = 4

#: A segment varies if its place has more values than this and it holds less than this share of them.
MANY_VALUES, SMALL_SHARE = 20, 0.05

#: Labelled addresses that the estimate of the branch above counts for.
PRIOR = 5

#: Standard errors within which a branch behaves like the one above it and is merged with it.
SIMILAR = 2.0

#: Share of blocked addresses from which a template is rejected.
REJECTED = 0.8


def host_of(url: Column) -> Column:
    """The host after the first ``://`` with A-Z in lower case, or an empty string."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")),
                       string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """The path after the host, without query and fragment, or an empty string."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule(rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest rule that fits, as a struct of verdict and rule; null if none does."""
    found = F.lit(None)
    for verdict, host, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(host + start).alias("rule"))).otherwise(found)
    return found


def _templates(shapes: DataFrame) -> DataFrame:
    """Name the branch of every (host, shape) at each level: branches, from the host downwards."""
    rows = shapes.withColumns({"branch": F.col("host"), "branches": F.array("host")})
    for level in range(LEVELS):
        rows = rows.withColumn("segment", F.coalesce(F.get("segments", F.lit(level)), F.lit("")))
        values = rows.groupBy("branch", "segment").agg(F.sum("n").alias("with_value"))
        places = values.groupBy("branch").agg(F.count("*").alias("values"), F.sum("with_value").alias("with_branch"))
        fixed = (values.join(places, "branch")
                 .where((F.col("values") <= MANY_VALUES) | (F.col("with_value") >= SMALL_SHARE * F.col("with_branch")))
                 .select("branch", "segment", F.lit(True).alias("fixed")))
        rows = saved(
            rows.join(fixed, ["branch", "segment"], "left")
            .withColumn("branch", F.concat_ws("/", "branch", F.when(F.col("fixed"), F.col("segment")).otherwise("*")))
            .withColumn("branches", F.concat("branches", F.array("branch"))).drop("fixed", "segment"), "url-branches")
    return rows


def _purity(shapes: DataFrame) -> DataFrame:
    """Template and smoothed share of blocked addresses of every (host, shape)."""
    everything = shapes.agg(
        ((F.sum("blocked") + 1) / (F.sum("labelled") + 2)).alias("share")).select(F.coalesce("share", F.lit(0.5)).alias("share"))
    rows = _templates(shapes).crossJoin(everything).withColumn("template", F.lit("*"))
    for level in range(LEVELS + 1):
        sums = (rows.groupBy(F.col("branches")[level].alias("at"))
                .agg(F.sum("blocked").alias("blocked_at"), F.sum("labelled").alias("labelled_at")))
        own = (F.col("blocked_at") + PRIOR * F.col("share")) / (F.col("labelled_at") + PRIOR)
        error = F.sqrt(F.col("share") * (1 - F.col("share")) / F.col("labelled_at"))
        differs = (F.col("labelled_at") > 0) & (F.abs(F.col("blocked_at") / F.greatest("labelled_at", F.lit(1)) - F.col("share"))
                                                > SIMILAR * error)
        rows = (rows.join(sums, F.col("branches")[level] == F.col("at"))
                .withColumns({"share": F.when(differs, own).otherwise(F.col("share")),
                              "template": F.when(differs, F.col("at")).otherwise(F.col("template"))})
                .drop("at", "blocked_at", "labelled_at"))
    return rows.select(F.col("host").alias("of_host"), F.col("shape").alias("of_shape"), "template",
                       F.col("share").alias("blocked_share"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Verdict on every address: page_id, host, path, rule (null if none fits), verdict, template, blocked_share.

    Needs page_id and url; other columns are ignored. A null address, or one
    without ``://``, has an empty host and path. Repeated rows are judged
    alike. Without any labelled address everything is allowed. An empty table
    gives no rows.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    # Digits vary between the pages of a section, so they are wildcards from the start.
    shape = F.regexp_replace("path", "[0-9]+", "#")
    ruled = parts.withColumns({"found": _rule(rules), "shape": shape})
    shapes = saved(ruled.groupBy("host", "shape").agg(
        F.count("*").alias("n"), F.count("found").alias("labelled"),
        F.count(F.when(F.col("found.verdict") == "block", 1)).alias("blocked"))
        .withColumn("segments", F.filter(F.split("shape", "/"), lambda s: s != "")), "url-shapes")
    purity = saved(_purity(shapes), "url-templates")
    verdict = F.coalesce("found.verdict", F.when(F.col("blocked_share") >= REJECTED, "block").otherwise("allow"))
    return (ruled.join(purity, (F.col("host") == F.col("of_host")) & (F.col("shape") == F.col("of_shape")), "left")
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"),
                    "template", "blocked_share"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the address of every row of `pages`."""
    return judge_urls(read_input(spark, data_dir, "pages"))
