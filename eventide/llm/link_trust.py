"""URL filter: explicit host and path rules, then trust and distrust carried along the link graph.

A url that a rule fits gets the rule's verdict. The others get the verdict of
their host. Trust starts at hosts with pages that a rule allows and follows the
links (personalised PageRank); distrust starts at hosts with blocked pages and
follows the links backwards, to those that link to them. A host is blocked if
its distrust exceeds its trust.

Edges between hosts come from the links in the pages. A link without a host
stays on its own host, and a host and its parent domain count as linked both
ways, because one owner runs both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.shared import ascii_lower, checkpointed, stored

#: (verdict, rule); a rule is a host and the beginning of a path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Steps along the links between two checkpoints.
STEPS_AT_ONCE = 4

#: Links that one task follows in a step, about.
LINKS_PER_TASK = 200_000

_LINK = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule whose host is ``host`` or a parent domain and whose path begins ``path``, and its verdict."""
    rule = verdict = F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def host_edges(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``weight`` of links between hosts; pages has ``host`` and ``html``.

    Links are counted per host before the shuffle.
    """
    link = F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))
    links = pages.select(F.col("host").alias("source"), link.alias("link"))
    absolute = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    target = F.when(F.col("link").rlike("^([A-Za-z][A-Za-z0-9+.-]*:)?//"), url_host(absolute)).otherwise(F.col("source"))
    links = links.select("source", target.alias("target")).groupBy("source", "target").agg(F.count("*").cast("double").alias("weight"))
    hosts = pages.select("host").distinct()
    parents = hosts.select(F.col("host").alias("child"), F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1).alias("parent"))
    parents = parents.filter("parent != ''")
    owned = parents.select(F.explode(F.array(F.struct(F.col("child").alias("source"), F.col("parent").alias("target")), F.struct(F.col("parent").alias("source"), F.col("child").alias("target")))).alias("e"))
    return links.union(owned.select("e.source", "e.target", F.lit(1.0))).filter("source != '' and target != ''")


def spread(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Personalised PageRank of several kinds at once.

    ``edges`` has ``kind, source, target, weight`` and ``seeds`` ``kind, node,
    start``; starts are scaled to one for each kind. Returns ``kind, node,
    score``. It goes on until every node that links reach has a score and less than
    ``tolerance`` of the mass, ``damping`` to the power of the steps, is still to move.
    """
    out = edges.groupBy("kind", "source").agg(F.sum("weight").alias("out"))
    steps = edges.groupBy("kind", "source", "target").agg(F.sum("weight").alias("weight")).join(out, ["kind", "source"])
    steps = checkpointed(steps.select("kind", F.col("source").alias("node"), "target", (F.col("weight") / F.col("out")).alias("share")))
    tasks = steps.count() // LINKS_PER_TASK + 1  # a step of a small graph isn't worth a file for each shuffle partition
    steps = steps.coalesce(tasks)
    total = seeds.groupBy("kind").agg(F.sum("start").alias("total"))
    starts = checkpointed(seeds.join(F.broadcast(total), "kind").select("kind", "node", (F.col("start") / F.col("total")).alias("score")).coalesce(tasks))
    restart = starts.select("kind", "node", (F.col("score") * (1 - damping)).alias("score"))
    scores, taken, reached, before = starts, 0, 0, -1
    while reached != before or damping**taken >= tolerance:
        for _ in range(STEPS_AT_ONCE):
            moved = scores.join(steps, ["kind", "node"]).select("kind", F.col("target").alias("node"), (F.col("score") * F.col("share") * damping).alias("score"))
            scores = moved.union(restart).groupBy("kind", "node").agg(F.sum("score").alias("score")).coalesce(tasks)
        scores = checkpointed(scores)
        taken, reached, before = taken + STEPS_AT_ONCE, scores.count(), reached
    return scores


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` of every row of ``pages`` (``page_id, url, html``).

    A url that is null or has no host gets an empty host, no rule and the
    verdict allow. So do urls of hosts that neither trust nor distrust reaches.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    named = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    rule, says = longest_rule(F.col("host"), F.col("path"), rules)
    judged = named.select("page_id", "host", "path", rule.alias("rule"), says.alias("says"))
    links = stored(host_edges(named), "host-edges")
    edges = links.select(F.lit("trust").alias("kind"), "source", "target", "weight").union(
        links.select(F.lit("distrust"), "target", "source", "weight")
    )
    kind = F.when(F.col("says") == "allow", "trust").otherwise("distrust")
    seeds = judged.filter("says is not null and host != ''").groupBy(kind.alias("kind"), F.col("host").alias("node")).agg(F.count("*").cast("double").alias("start"))
    scores = spread(edges, seeds).groupBy("node").agg(
        F.sum(F.when(F.col("kind") == "trust", F.col("score")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(F.col("kind") == "distrust", F.col("score")).otherwise(0.0)).alias("distrust"),
    )
    scores = checkpointed(scores.withColumnRenamed("node", "host"))
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    by_host = F.when(distrust > trust, "block").otherwise("allow")
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("says", by_host).alias("verdict"), trust.alias("trust"), distrust.alias("distrust")
    )
