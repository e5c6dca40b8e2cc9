"""URL filter: fixed rules, and a tree of path templates learned from examples.

The path of each URL becomes a template. Digits turn into wildcards, and so
does a whole segment where the paths of a host branch into ever new values.
Branches whose share of bad examples doesn't differ more than by chance from
that of their siblings are judged together with them. A template is rejected if
its share of bad examples, smoothed towards a low prior, is too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulant.llm.steps import stored

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Path segments of a template; what follows is one more.
LEVELS = 4
#: A segment varies if at least so many values stand for two URLs each or fewer.
MANY_VALUES = 16
#: Examples that the prior counts for, and its share of bad ones.
PRIOR_EXAMPLES, PRIOR_BAD = 5, 0.1


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def shown_text(html: Column) -> Column:
    """The text of a page without markup, scripts and styles."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return F.replace(F.replace(F.replace(bare, F.lit("&lt;"), F.lit("<")), F.lit("&gt;"), F.lit(">")), F.lit("&amp;"), F.lit("&"))


def _words(text: Column) -> Column:
    """The distinct lower-case words of a text."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != ""))


def telling_words(
    texts: DataFrame, text_column: str, bad_column: str, least: int = 5, ratio: float = 4.0, most: int = 2000
) -> list[str]:
    """Words that give bad texts away.

    They stand in at least ``least`` bad texts, and in a share of these at
    least ``ratio`` times that of the good ones, smoothed by one text. Only the
    ``most`` frequent are returned, which bounds the size of the classifier.
    Texts whose ``bad_column`` is NULL are not learnt from.
    """
    known = texts.select(_words(F.col(text_column)).alias("words"), F.col(bad_column).cast("boolean").alias("bad")).filter("bad is not null")
    bad, good = known.agg(F.count_if("bad"), F.count_if(~F.col("bad"))).first()
    found = known.select("bad", F.explode("words").alias("word")).groupBy("word").agg(F.count_if("bad").alias("b"), F.count_if(~F.col("bad")).alias("g"))
    telling = found.filter((F.col("b") >= least) & ((F.col("b") + 1) * (good + 2) >= ratio * (F.col("g") + 1) * (bad + 2)))
    return [r["word"] for r in telling.orderBy(F.desc("b"), "word").limit(most).collect()]


def reads_bad(text: Column, telling: list[str]) -> Column:
    """Whether a text holds a telling word; NULL for a NULL text."""
    return F.arrays_overlap(_words(text), F.lit(telling) if telling else F.array().cast("array<string>"))


def _ruled(rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits ``host`` and ``path``, with its action."""
    fits = []
    for action, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        host, _, path = rule.partition("/")
        own = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fits.append(F.when(own & F.col("path").startswith(f"/{path}"), F.struct(F.lit(rule).alias("rule"), F.lit(action).alias("action"))))
    return F.coalesce(*fits)


def _templates(shapes: DataFrame) -> DataFrame:
    """Put wildcards where segments vary, one level of the tree at a time.

    ``shapes`` has a row for each host and list of segments, with its number of
    URLs and of good and bad examples.
    """
    tree = shapes.withColumn("template", F.col("segments"))
    for level in range(LEVELS + 1):
        parent = F.slice("template", 1, level)
        branches = tree.withColumn("parent", parent).filter(F.size("template") > level).groupBy("host", "parent").agg(
            F.count_distinct(F.get("template", F.lit(level))).alias("values"), F.sum("n").alias("urls")
        )
        varied = branches.filter(f"values >= {MANY_VALUES} and 2 * values >= urls").select("host", "parent", F.lit(True).alias("varied"))
        tree = (
            tree.withColumn("parent", parent)
            .join(varied, ["host", "parent"], "left")
            .withColumn("template", F.transform("template", lambda s, i: F.when(F.col("varied") & (i == level), "*").otherwise(s)))
            .drop("parent", "varied")
        )
    return tree


def _judged(tree: DataFrame) -> DataFrame:
    """Smoothed share of bad examples of each template."""
    parent = F.slice("template", 1, F.greatest(F.size("template") - 1, F.lit(0)))
    leaves = tree.groupBy("host", "template").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).withColumn("parent", parent)
    around = Window.partitionBy("host", "parent")
    known, all_known = F.col("good") + F.col("bad"), F.sum(F.col("good") + F.col("bad")).over(around)
    all_bad = F.sum("bad").over(around)
    pooled = all_bad / F.greatest(all_known, F.lit(1))
    by_chance = 2 * F.sqrt(pooled * (1 - pooled) / F.greatest(known, F.lit(1)))
    alike = (known > 0) & (F.abs(F.col("bad") / F.greatest(known, F.lit(1)) - pooled) <= by_chance)
    bad, n = F.when(alike, all_bad).otherwise(F.col("bad")), F.when(alike, all_known).otherwise(known)
    return leaves.select("host", "template", ((bad + PRIOR_EXAMPLES * PRIOR_BAD) / (n + PRIOR_EXAMPLES)).alias("bad_share"))


def judge_urls(
    pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, id_column: str = "page_id", url_column: str = "url",
    bad_column: str | None = None, reject: float = 0.5,
) -> DataFrame:
    """Allow or block every URL.

    A rule has an action and a host with the start of a path; it also fits all
    subdomains, and the longest fitting rule decides. Other URLs are blocked if
    the smoothed share of bad examples of their template is at least ``reject``.
    Examples are the URLs that a rule decides and, if given, those others whose
    ``bad_column`` isn't NULL. A NULL URL or one without ``://`` has an empty
    host and path, and is allowed unless its template is rejected. Repeated rows
    are judged alike and count as examples again. An empty table gives no rows.
    """
    host, path = host_and_path(F.col(url_column))
    bad = F.lit(None).cast("boolean") if bad_column is None else F.col(bad_column).cast("boolean")
    urls = pages.select(F.col(id_column).alias("page"), host.alias("host"), path.alias("path"), bad.alias("bad"))
    parts = F.filter(F.split(F.regexp_replace("path", "[0-9]+", "*"), "/"), lambda s: s != "")
    deep = F.size(parts) > LEVELS
    segments = F.when(deep, F.concat(F.slice(parts, 1, LEVELS), F.array(F.array_join(F.slice(parts, LEVELS + 1, F.greatest(F.size(parts), F.lit(1))), "/")))).otherwise(parts)
    urls = urls.select("*", _ruled(rules).alias("ruled"), segments.alias("segments"))
    example = F.coalesce(F.col("ruled.action") == "block", "bad")
    shapes = urls.groupBy("host", "segments").agg(
        F.count("*").alias("n"), F.count_if(~example).alias("good"), F.count_if(example).alias("bad")
    )
    tree = stored(_templates(shapes).select("host", "segments", "template", "good", "bad"), "url-templates")
    judged = stored(tree.select("host", "segments", "template").join(_judged(tree), ["host", "template"]), "url-verdicts")
    by_method = F.when(F.col("bad_share") >= reject, "block").otherwise("allow")
    return urls.join(judged, ["host", "segments"], "left").select(
        F.col("page").alias(id_column), "host", "path", F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.action", by_method).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "bad_share",
    )


def labelled_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The distinct words of each labelled document, as a text, with its label.

    Labels grow with the documents, so they are never sent to all tasks. Both
    tables are dealt by document instead, and of the texts only what is needed.
    """
    words = docs.select("doc_id", F.array_join(_words(F.col("text")), " ").alias("text"))
    return words.join(labels.hint("merge"), "doc_id")


def judge_urls_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts for the URLs of all ``pages``.

    The bad examples are pages that read like the ``documents`` that ``labels``
    call poor.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", (F.col("quality") == 0).alias("poor"))
    telling = telling_words(labelled_words(docs, labels), "text", "poor")
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    return judge_urls(pages.select("page_id", "url", reads_bad(shown_text(F.col("html")), telling).alias("poor")), bad_column="poor")
