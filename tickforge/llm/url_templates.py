"""Judge web addresses by rules for hosts and paths, and by templates learned from labelled addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.session import cut_lineage
from tickforge.sources.tables import read_table

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Rules of the production filter: a host with its subdomains, the start of the path, and the verdict.
PRODUCTION_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
                    "net/es/": "block", "net/fr/": "block"}


def split_url(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without ``://``."""
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), CAPITALS, CAPITALS.lower()), F.regexp_extract(text, parts, 2)


def matching_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule whose host is the address's or a parent of it and whose path starts the address's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        of, slash, start = rule.partition("/")
        fits = ((host == of) | host.endswith("." + of)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def address_templates(addresses: DataFrame, common: float = 0.02) -> DataFrame:
    """Add ``template``, an array: the host, then each path segment or ``*`` where it varies.

    Expects distinct ``host`` and ``path``. A segment keeps its name if it has no
    digit and makes up at least ``common`` of what the host's addresses have at
    its place; all others share the wildcard. A host thus has at most
    ``1 / common`` names at each place, and paths of any depth take one pass.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    addresses = addresses.withColumn("_segments", segments)
    names = (addresses.select("host", F.posexplode("_segments").alias("_at", "_name"))
             .groupBy("host", "_at", "_name").agg(F.count(F.lit(1)).alias("_n")))
    places = names.groupBy("host", "_at").agg(F.sum("_n").alias("_all"))
    named = (names.filter(~F.col("_name").rlike("[0-9]")).join(places, ["host", "_at"])
             .filter(F.col("_n") >= common * F.col("_all"))
             .groupBy("host").agg(F.collect_list(F.concat_ws("/", "_at", "_name")).alias("_named")))
    step = F.transform("_segments", lambda s, i: F.when(
        F.array_contains("_named", F.concat_ws("/", i, s)), s).otherwise("*"))
    return (addresses.join(named, "host", "left").withColumn("template", F.concat(F.array("host"), step))
            .drop("_segments", "_named"))


def _branches() -> Column:
    """The branches a template hangs on, from the top: those of its own host and their like on all hosts."""
    def at(depth: Column) -> Column:
        own = F.slice("template", F.lit(1), depth)
        alike = F.concat(F.array(F.lit("*")), F.slice("template", F.lit(2), depth - 1))
        return F.array(F.struct((2 * depth).alias("rank"), alike.alias("branch")),
                       F.struct((2 * depth + 1).alias("rank"), own.alias("branch")))

    return F.flatten(F.transform(F.sequence(F.lit(1), F.size("template")), at))


def merged_branches(branches: DataFrame, alike: float = 1.96) -> DataFrame:
    """Pool the labels of similar branches, from rows ``(branch, n, bad)``.

    Branches of one parent are compared with all of them together: those whose
    share of blocked addresses is within ``alike`` standard errors of the common
    one are merged, so that small branches lend each other weight.
    """
    parent = F.slice("branch", F.lit(1), F.size("branch") - 1)
    branches = branches.withColumn("parent", F.when(F.size("branch") > 1, parent))
    families = branches.groupBy("parent").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    share = (F.col("all_bad") + 0.5) / (F.col("all_n") + 1)
    off = F.abs(F.col("bad") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    compared = branches.join(families, "parent", "left").withColumn("merged", F.coalesce(off <= alike, F.lit(False)))
    pools = compared.filter("merged").groupBy("parent").agg(F.sum("n").alias("pool_n"), F.sum("bad").alias("pool_bad"))
    return compared.join(pools, "parent", "left").select(
        "branch", F.when(F.col("merged"), F.col("pool_n")).otherwise(F.col("n")).alias("n"),
        F.when(F.col("merged"), F.col("pool_bad")).otherwise(F.col("bad")).alias("bad"))


def template_purity(templates: DataFrame, strength: float = 5.0) -> DataFrame:
    """Smoothed share of blocked addresses for each template, from rows ``(template, n, bad)``.

    ``n`` counts labelled addresses, ``bad`` the blocked ones among them. The
    estimate starts from the share of all labels and walks down the template's
    branches, at each depth first the branch of the same segments on all hosts,
    then the host's own. Each draws the estimate towards its labels, against
    ``strength`` labels' worth of what came before. A template without labels
    so takes the purity of its nearest labelled branch.
    """
    n, bad = templates.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    labelled = (templates.filter("n > 0").select("n", "bad", F.explode(_branches()).alias("at"))
                .groupBy(F.col("at.branch").alias("branch")).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")))
    # the branch of all hosts together is left out, as the estimate starts from it
    walk = (templates.select("template", F.explode(_branches()).alias("at"))
            .select("template", "at.rank", "at.branch").filter(F.size("branch") + F.col("rank") % 2 > 1)
            .join(merged_branches(cut_lineage(labelled)), "branch")
            .groupBy("template").agg(F.array_sort(F.collect_list(F.struct("rank", "n", "bad"))).alias("walk")))
    base = F.lit((bad + 1) / (n + 2))
    purity = F.aggregate("walk", base, lambda p, b: (b["bad"] + strength * p) / (b["n"] + strength))
    return templates.select("template").join(walk, "template", "left").select(
        "template", F.coalesce(purity, base).alias("p_block"))


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", labels: str | None = None,
               reject: float = 0.8) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``p_block`` and ``verdict`` to each row.

    An address that a rule fits takes the rule's verdict. Any other is blocked
    if its path template's smoothed share of blocked addresses reaches
    ``reject``. Labels come from the boolean column ``labels`` (true: blocked)
    and, where it is null or not given, from the rules' verdicts. Without any
    label, every share is a half. Null addresses and those without a host are
    allowed. Repeated rows each get the same verdict, and each counts as a
    label. Columns with one of the added names are replaced.
    """
    added = ["host", "path", "rule", "template", "p_block", "verdict"]
    host, path = split_url(url)
    rows = pages.withColumn("_host", host).withColumn("_path", path)
    ruled = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.lit(None)
    label = F.col(labels) if labels else F.lit(None).cast("boolean")
    rows = rows.withColumn("_label", label).drop(*added).withColumnsRenamed({"_host": "host", "_path": "path"})
    rows = rows.withColumn("rule", matching_rule(rules, F.col("host"), F.col("path")))
    decided = F.element_at(ruled, F.col("rule")) if rules else F.lit(None).cast("string")
    rows = rows.withColumn("_decided", decided)
    blocked = F.coalesce("_label", F.col("_decided") == "block")
    addresses = rows.groupBy("host", "path").agg(F.count(blocked).alias("n"), F.count_if(blocked).alias("bad"))
    addresses = cut_lineage(address_templates(cut_lineage(addresses)))
    templates = cut_lineage(addresses.groupBy("template").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")))
    learned = addresses.select("host", "path", "template").join(template_purity(templates), "template")
    guess = F.when((F.col("host") != "") & (F.col("p_block") >= reject), "block").otherwise("allow")
    return (rows.join(learned, ["host", "path"]).withColumn("verdict", F.coalesce("_decided", guess))
            .drop("_label", "_decided"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the address of every web page under the production rules."""
    judged = judge_urls(read_table(spark, root, "pages").select("page_id", "url"), PRODUCTION_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "p_block")
