"""Secret scan that links the parts of multipart credentials.

Passwords, access keys and long hex strings are reported wherever they occur.
User names, random-looking strings and endpoints are weak evidence: each is
common in harmless text. They are reported only where complementary parts stand
close together in the same document.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from widecol.llm.tables import identify, same_document
from widecol.session import read_table

ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
#: Kind, pattern, shortest match, texts of which a document must hold one to have a match.
#: In the order in which spans that start together are listed. Look-aheads skip most positions cheaply.
STRONG = [
    (
        "assign",
        rf"(?=[PpSsTtAa])(?i:password|passwd|secret|token|api_?key){ASSIGNED}([A-Za-z0-9+/_.=-]+)",
        None,
        (":", "="),
    ),
    ("access", r"AKIA[A-Z0-9]+", 20, ("AKIA",)),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 24, ()),
]
WEAK = [
    (
        "login",
        rf"(?=[UuLlCcAa])(?i:user_?name|login|client_?id|account_?id){ASSIGNED}[A-Za-z0-9._@-]{{3,}}",
        None,
        (":", "="),
    ),
    (
        "random",
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{32})"
        r"(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]+",
        None,
        (),
    ),
    (
        "endpoint",
        rf"https?://[A-Za-z0-9.-]+(?::[0-9]+)?|(?=[HhEeSs])(?i:host|endpoint|server){ASSIGNED}[A-Za-z0-9.:-]{{4,}}",
        None,
        (":", "="),
    ),
]
KINDS = [kind for kind, *_ in STRONG + WEAK]
ROLE = {"assign": "secret", "hex": "secret", "random": "secret", "access": "identity", "login": "identity", "endpoint": "endpoint"}
#: Length of the shortest value of an assignment.
MIN_VALUE = 6


def _matches(pieces: Column, found: Column, kind: str, pattern: str) -> Column:
    """The matches ``found`` between ``pieces``: order, length of the text since the last match, own length."""

    def part(hit, i):
        value = F.regexp_extract(hit, pattern, 1) if kind == "assign" else hit
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            i.alias("nth"),
            F.length(F.get(pieces, i)).alias("gap"),
            F.length(hit).alias("size"),
            F.length(value).alias("value_size"),
        )

    return F.transform(found, part)


def find_parts(rows: DataFrame) -> DataFrame:
    """Every match in ``rows`` (``_id``, ``_row``, ``_text``): ``kind``, ``start`` and ``end`` in code points."""
    patterns = [(k, p, marks) for k, p, _, marks in STRONG + WEAK]

    def found(pattern: str, marks: tuple[str, ...]) -> Column:
        hits = F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))
        return F.when(reduce(or_, [F.contains("_text", F.lit(m)) for m in marks]), hits) if marks else hits

    searched = rows.select("_id", "_row", "_text", *[found(p, marks).alias(f"_found_{k}") for k, p, marks in patterns])
    split = searched.select(
        "_id",
        "_row",
        *[f"_found_{k}" for k, *_ in patterns],
        *[F.when(F.size(f"_found_{k}") > 0, F.split("_text", p, -1)).alias(f"_pieces_{k}") for k, p, _ in patterns],
    )
    none = F.array().cast("array<struct<kind:int,nth:int,gap:int,size:int,value_size:int>>")
    parts = [F.coalesce(_matches(F.col(f"_pieces_{k}"), F.col(f"_found_{k}"), k, p), none) for k, p, _ in patterns]
    # Copies of a document give the same parts; they are scanned as one.
    hits = (
        split.select("_id", "_row", F.explode(F.concat(*parts)).alias("p"))
        .select("_id", "_row", "p.*")
        .repartition("_id", "_row")
        .distinct()
    )
    so_far = Window.partitionBy("_id", "_row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    placed = hits.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
    wanted = F.lit(True)
    for kind, _, shortest, _ in STRONG:
        least = MIN_VALUE if kind == "assign" else shortest
        wanted = wanted & ((F.col("kind") != KINDS.index(kind)) | (F.col("value_size") >= least))
    return placed.where(wanted).select("_id", "_row", "kind", (F.col("end") - F.col("size")).alias("start"), "end")


def link_credentials(parts: DataFrame, reach: int) -> DataFrame:
    """``parts`` without the weak ones that stand alone.

    Each part is joined, by a range frame over start positions, with the parts
    of its document that start within ``reach`` code points of it. A weak login
    needs a secret there, a weak secret an identity, an endpoint both. Weak
    parts inside a strong one are the same find and go.
    """
    near = Window.partitionBy("_id", "_row").orderBy("start").rangeBetween(-reach, reach)
    before = Window.partitionBy("_id", "_row").orderBy("start").rangeBetween(-reach, 0)
    role = F.element_at(F.array(*[F.lit(ROLE[k]) for k in KINDS]), F.col("kind") + 1)
    strong = F.col("kind") < len(STRONG)
    seen = parts.select(
        "*",
        role.alias("role"),
        F.max(role == "secret").over(near).alias("has_secret"),
        F.max(role == "identity").over(near).alias("has_identity"),
        F.coalesce(F.max(F.when(strong, F.col("end"))).over(before), F.lit(0)).alias("covered"),
    )
    needed = (
        F.when(F.col("role") == "secret", F.col("has_identity"))
        .when(F.col("role") == "identity", F.col("has_secret"))
        .otherwise(F.col("has_secret") & F.col("has_identity"))
    )
    return seen.where(strong | (needed & (F.col("covered") <= F.col("start")))).select(*parts.columns)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 400) -> DataFrame:
    """The secrets of each document: the id and ``spans``, an array of (start, kind, end).

    Positions are code points, ends exclusive. One row per input row; a null or
    empty text has no spans. Copies of a row get equal results.
    """
    rows = identify(docs, id_col, text_col)
    spans = (
        link_credentials(find_parts(rows), reach)
        .groupBy("_id", "_row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    )
    keys = rows.select("_id", "_row")
    return keys.join(spans, same_document(keys, spans), "left").select(
        keys["_id"].alias(id_col),
        F.coalesce("spans", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")).alias("spans"),
    )


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document as ``kind:start:end`` lists, with counts and a digest of the strong ones."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
        )

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")

    base = F.filter("spans", lambda s: s["kind"] < len(STRONG))
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k, *_ in STRONG],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
