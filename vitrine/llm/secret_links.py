"""Secrets in text, with credentials linked from their parts, in DataFrame operations only.

Strong patterns are reported wherever they match.  Weak candidates (user or
client identifiers, long mixed tokens, service addresses) are reported only when
complementary parts stand within one scope, a stretch of SCOPE code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import stored

SCOPE = 200

#: Strong kinds in the order of report: pattern, least length of the value (group 1, else the match).
STRONG = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

#: Weak kinds: what names an account, what may unlock it, where it is used.
WEAK = {
    "identifier": (
        r"""(?i:client_?id|user_?name|user_?id|login|account|access_?key_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""",
        4,
    ),
    "secret": (
        r"(?<![A-Za-z0-9+/_-])((?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{32,}+={0,2})",
        32,
    ),
    "endpoint": (r"""([a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+)""", 8),
}
KINDS = {**STRONG, **WEAK}


def _pieces(text: Column, kind: str) -> Column:
    """Per match of a kind, in order: its number, length, value length and the length of the text since the last one."""
    pattern = KINDS[kind][0]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    made = F.transform(
        F.arrays_zip(found.alias("match"), F.slice(gaps, F.lit(1), F.size(found)).alias("gap")),
        lambda x, i: F.struct(
            F.lit(list(KINDS).index(kind)).alias("kind"),
            i.alias("n"),
            F.length(x["gap"]).alias("gap"),
            F.length(x["match"]).alias("length"),
            F.length(F.regexp_extract(x["match"], pattern, 1)).alias("value"),
        ),
    )
    return F.when(text.rlike(pattern), made)


def _near(parts: DataFrame, others: DataFrame) -> DataFrame:
    """The parts that have one of the others within SCOPE code points, by interval join.

    Each part is entered in the scope-wide bins that it and its surroundings
    touch, the others in the bin of their start, so only neighbours meet.
    """
    first = F.floor((F.col("start") - SCOPE) / SCOPE)
    bins = F.sequence(first, F.floor((F.col("end") + SCOPE) / SCOPE))
    a = parts.withColumn("bin", F.explode(bins)).alias("a")
    # A long part is met in every bin it covers.
    b = others.withColumn("bin", F.explode(F.sequence(F.floor(F.col("start") / SCOPE), F.floor(F.col("end") / SCOPE)))).alias("b")
    close = (F.col("b.start") <= F.col("a.end") + SCOPE) & (F.col("b.end") >= F.col("a.start") - SCOPE)
    met = a.join(b, (F.col("a.row") == F.col("b.row")) & (F.col("a.bin") == F.col("b.bin")) & close, "left_semi")
    return met.drop("bin").distinct()


def secret_spans(docs: DataFrame) -> DataFrame:
    """Every row's doc_id with `spans`: an array of (start, kind number, end, kind), sorted, empty if none.

    Offsets count code points from 0, the end exclusive.  Matches of one kind
    are leftmost and do not overlap.  Only (doc_id, text) is read; a null text
    counts as empty; repeated rows are reported each.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    read = docs.select("doc_id", text.alias("text"))
    rows = stored(
        read.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.flatten(F.array_compact(F.array(*(_pieces(F.col("text"), k) for k in KINDS)))).alias("pieces"),
        ),
        "secret-matches",
    )
    piece = rows.select("row", F.explode("pieces").alias("p")).select("row", "p.*")
    to_here = Window.partitionBy("row", "kind").orderBy("n")
    end = F.sum(F.col("gap") + F.col("length")).over(to_here)
    least = F.element_at(F.lit([least for _, least in KINDS.values()]), F.col("kind") + 1)
    located = piece.select("row", "kind", (end - F.col("length")).alias("start"), end.alias("end"), "value")
    located = stored(located.where(F.col("value") >= least).drop("value"), "secret-parts")

    number = {kind: n for n, kind in enumerate(KINDS)}
    of = lambda *kinds: located.where(F.col("kind").isin([number[k] for k in kinds]))
    names, unlocks = of("access", "identifier"), of("assign", "hex", "secret")
    secrets = _near(of("secret"), names)
    identifiers = _near(of("identifier"), unlocks)
    complete = _near(unlocks, names)
    endpoints = _near(of("endpoint"), complete)
    reported = of(*STRONG).unionByName(secrets).unionByName(identifiers).unionByName(endpoints)
    name = F.element_at(F.lit(list(KINDS)), F.col("kind") + 1)
    spans = reported.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", name.alias("name")))).alias("spans"))
    return rows.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")
