"""Judge URLs by explicit rules, and all others by path templates learnt from the URLs the rules decide.

The paths of each host form a tree. Where a position takes many different values (ids, dates, titles) they
are generalised to ``*``, which leaves templates such as ``/en/*``. Templates that differ in one name are
siblings; those whose labels don't differ more than chance allows are merged and share their labels. The same
template on other hosts tells what to expect on a host without labels. A template is rejected if the share of blocked pages among its labels, smoothed towards the share over
all pages, is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.llm.tables import read, saved

RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
         ("com/de/", "block"))
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A position is variable if it takes more values than this and most of them only once.
NAMES = 10
PURITY = 0.8
PRIOR_PAGES = 5
DEVIATIONS = 2.0


def url_host(url: str) -> Column:
    """Host in lower case: from the first ``://`` to the next ``/``, ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), CAPITALS, SMALL), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty for a URL without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: str) -> Column:
    return F.get(F.split(url, "://", 2), F.lit(1))


def longest_rule(rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; both null if none fits.

    A rule such as ``example.org/es/`` fits its host and all subdomains if the path starts with the rule's.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, says in sorted(rules, key=lambda r: len(r[0])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def path_templates(paths: DataFrame) -> DataFrame:
    """Add ``template`` to distinct ``host`` and ``path`` pairs: the path with variable segments as ``*``.

    Also adds ``family``, the template with its last name generalised as well, which siblings share.
    """
    open_paths = paths.withColumns({"parts": F.split(F.regexp_replace("path", "^/|/$", ""), "/"), "template": F.lit("")})
    numbers = F.array_join(F.transform("parts", lambda p: F.concat(F.lit("/"), F.when(p.rlike("[0-9]"), "*").otherwise(p))), "")
    done = None
    while True:
        # A path that shares its template so far with no other has no more siblings to learn from.
        together = open_paths.groupBy("host", "template").agg((F.count("*") == 1).alias("alone"))
        open_paths = saved(open_paths.join(together, ["host", "template"]), "url-tree")
        ends = F.col("alone") | (F.size("parts") == 0)
        ended = open_paths.where(ends).withColumn("template", F.concat("template", numbers)).drop("parts", "alone")
        done = ended if done is None else done.unionByName(ended)
        open_paths = open_paths.where(~ends).drop("alone").withColumn("part", F.col("parts")[0])
        if open_paths.isEmpty():
            return saved(done, "url-templates").withColumn("family", F.regexp_replace("template", r"/[^/*]+((/\*)*)$", r"/*$1"))
        values = open_paths.groupBy("host", "template", "part").agg(F.count("*").alias("n"))
        variable = (values.groupBy("host", "template").agg(F.count("*").alias("kinds"), F.count_if(F.col("n") == 1).alias("once"))
                    .where((F.col("kinds") > NAMES) & (2 * F.col("once") > F.col("kinds"))).select("host", "template", F.lit(True).alias("vary")))
        name = F.when(F.col("vary") | F.col("part").rlike("[0-9]"), "*").otherwise(F.col("part"))
        open_paths = open_paths.join(variable, ["host", "template"], "left").withColumns(
            {"template": F.concat("template", F.lit("/"), name), "parts": F.slice("parts", 2, F.size("parts"))}).drop("part", "vary")


def rejected_templates(labelled: DataFrame) -> DataFrame:
    """``host`` and ``template`` of rejected templates.

    ``labelled`` has ``host``, ``template``, ``family`` and the number of ``blocked`` and ``allowed`` pages. Where a host
    has few labels, those of the same template on other hosts count, and where these are few too, the share of all.
    """
    total, labels = labelled.agg(F.sum("blocked"), F.sum(F.col("blocked") + F.col("allowed"))).first()
    prior = (total or 0) / (labels or 1)
    own = labelled.groupBy("host", "family", "template").agg(F.sum("blocked").alias("blocked"),
                                                             F.sum(F.col("blocked") + F.col("allowed")).alias("labels"))
    pooled = own.groupBy("host", "family").agg(F.sum("blocked").alias("_b"), F.sum("labels").alias("_n"))
    share = F.coalesce(F.try_divide("_b", "_n"), F.lit(0.0))
    # Half a page is added on both sides, so that a share of 0 or 1 leaves room for chance too.
    spread = F.sqrt((F.col("_b") + 0.5) * (F.col("_n") - F.col("_b") + 0.5)) / (F.col("_n") + 1)
    like = F.abs(F.col("blocked") - F.col("labels") * share) <= DEVIATIONS * spread * F.sqrt("labels")
    branches = own.join(pooled, ["host", "family"]).select(
        "host", "family", "template", "blocked", "labels", F.when(like, F.lit("")).otherwise(F.col("template")).alias("branch"))
    merged = branches.groupBy("host", "family", "branch").agg(F.sum("blocked").alias("_b"), F.sum("labels").alias("_n"))
    hosts = own.groupBy("template").agg(F.sum("blocked").alias("_all_b"), F.sum("labels").alias("_all_n"))
    elsewhere = (F.col("_all_b") - F.col("blocked") + PRIOR_PAGES * prior) / (F.col("_all_n") - F.col("labels") + PRIOR_PAGES)
    purity = (F.col("_b") + PRIOR_PAGES * elsewhere) / (F.col("_n") + PRIOR_PAGES)
    return (branches.join(merged, ["host", "family", "branch"]).join(hosts, "template")
            .where(purity >= PURITY).select("host", "template"))


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for the ``page_id`` and ``url`` of each row.

    The longest fitting rule decides. Where none fits, the page is blocked if its template is rejected.
    Null and malformed URLs have an empty host and path and are allowed; repeated rows are each judged.
    """
    name, verdict = longest_rule(rules)
    ruled = saved(pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
                  .withColumns({"rule": name, "says": verdict}), "urls")
    labels = ruled.groupBy("host", "path").agg(F.count_if(F.col("says") == "block").alias("blocked"),
                                               F.count_if(F.col("says") == "allow").alias("allowed"))
    templates = path_templates(labels)
    rejected = templates.join(rejected_templates(templates), ["host", "template"]).select("host", "path", F.lit("block").alias("learnt"))
    return (ruled.join(rejected, ["host", "path"], "left")
            .select("page_id", "host", "path", "rule", F.coalesce("says", "learnt", F.lit("allow")).alias("verdict")))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read(spark, tables_dir, "pages"))
