"""Secret scans over an incremental ledger of text blobs.

Every version of a text is addressed by the SHA-256 of its content. A ledger
table remembers which blobs were scanned under which version of each rule, so
a run reads only unseen (blob, rule version) pairs, however many paths or
historical versions share a text. The findings are then joined back to all
paths. Everything runs as DataFrame expressions. Further columns of a table, whatever
their names, stay as they are when secrets are masked.

Spans count code points; the end is exclusive. Defined results: a NULL text
counts as empty; repeated rows each get the findings of their text; an empty
table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.tables import read, stored
from deskpulse.session import run_dir


@dataclass(frozen=True)
class Rule:
    """A pattern whose ``group`` must have ``least`` characters; a changed rule gets a new version."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    version: int = 1


RULES = (
    Rule("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    # Runs that are too short hold no longer one, so the length can stand in the pattern.
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")

LEDGER = "blob_id binary, kind string, rule_version int, spans array<struct<start:bigint,end:bigint>>"
MASK = "[REDACTED]"


def matches_of(text: Column, rule: Rule) -> Column:
    """Each leftmost non-overlapping match and the length of its decisive group."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    if not rule.group:
        return F.transform(whole, lambda m: F.struct(F.length(m).alias("length"), F.length(m).alias("decisive")))
    return F.zip_with(whole, F.regexp_extract_all(text, pattern, F.lit(rule.group)),
                      lambda m, g: F.struct(F.length(m).alias("length"), F.length(g).alias("decisive")))


def spans_of(text: Column, found: Column, rule: Rule) -> Column:
    """Start and end of the matches that are long enough, from the lengths of what lies between."""
    none = F.lit(None).cast("array<struct<start:bigint,end:bigint>>")
    empty = F.coalesce(none, F.array().cast("array<struct<start:bigint,end:bigint>>"))
    between = F.transform(F.split(text, rule.pattern, -1), lambda part: F.length(part))
    start = F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans"))

    def add(done: Column, step: Column) -> Column:
        begin = done["at"] + step["gap"]
        end = begin + step["found"]["length"]
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(step["found"]["decisive"] >= rule.least, F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    steps = F.zip_with(found, between, lambda f, gap: F.struct(f.alias("found"), gap.alias("gap")))
    walked = F.aggregate(F.slice(steps, F.lit(1), F.size(found)), start, add, lambda done: done["spans"])
    return F.when(F.size(found) > 0, walked).otherwise(empty)


def addressed(docs: DataFrame) -> DataFrame:
    """Add ``blob_id``, the content address of the text."""
    return docs.withColumn("text", F.coalesce(F.col("text"), F.lit(""))).withColumn(
        "blob_id", F.unhex(F.sha2("text", 256)))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger's rows; a ledger that was never written has none."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_unseen(docs: DataFrame, versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger lacks, append it there and return the ledger.

    ``versions`` holds the ``doc_id`` and ``blob_id`` of ``docs``. One document
    stands for each blob, so only its text is read.
    """
    spark = docs.sparkSession
    all_rules = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("rule_version")) for r in rules])
    holders = versions.groupBy("blob_id").agg(F.min(F.coalesce("doc_id", F.lit(-1))).alias("holder"))
    unseen = (holders.select("blob_id", "holder", F.inline(all_rules))
              .join(read_ledger(spark, ledger_path), ["blob_id", "kind", "rule_version"], "left_anti")
              .groupBy("blob_id", "holder").agg(F.collect_set("kind").alias("kinds")))
    texts = addressed(docs.select("doc_id", "text")).withColumn("holder", F.coalesce("doc_id", F.lit(-1)))
    todo = texts.join(unseen.hint("shuffle_hash"), ["holder", "blob_id"]).select("blob_id", "text", "kinds")
    found = todo.select("*", *[F.when(F.array_contains("kinds", r.kind), matches_of(F.col("text"), r)).alias(r.kind)
                               for r in rules])
    results = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("rule_version"),
                                 F.when(F.col(r.kind).isNotNull(), spans_of(F.col("text"), F.col(r.kind), r)).alias("spans"))
                        for r in rules])
    new = found.select("blob_id", F.inline(results)).where(F.col("spans").isNotNull())
    new.write.mode("append").parquet(ledger_path)
    return read_ledger(spark, ledger_path)


def findings_by_version(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Join the findings under the current rules back to every path: ``found`` is sorted by start, then rule."""
    current = [f"{r.kind}:{r.version}" for r in rules]
    place = F.array_position(F.lit([r.kind for r in rules]), F.col("kind")).alias("place")
    hits = (ledger.where(F.concat_ws(":", "kind", "rule_version").isin(current) & (F.size("spans") > 0))
            .select("blob_id", "kind", place, F.inline("spans")).distinct()
            .groupBy("blob_id").agg(F.sort_array(F.collect_list(F.struct("start", "place", "end", "kind"))).alias("found")))
    return versions.join(hits, "blob_id", "left")


def redacted(docs: DataFrame, ledger_path: str) -> DataFrame:
    """The documents with every found secret replaced by a mask; others stay as they are."""
    versions = stored(addressed(docs).select("doc_id", "blob_id"), "versions")
    hits = (findings_by_version(versions, scan_unseen(docs, versions, ledger_path)).where(F.col("found").isNotNull())
            .select(F.coalesce("doc_id", F.lit(-1)).alias("holder"), "blob_id", "found").distinct())
    text = F.col("row.text")

    def mask(done: Column, span: Column) -> Column:
        kept = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(span["start"] - done["at"], F.lit(0)).cast("int"))
        joined = F.when(span["start"] < done["at"], F.lit("")).otherwise(F.concat(kept, F.lit(MASK)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["out"], joined).alias("out"))

    masked = F.aggregate("found", F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")), mask,
                         lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    # The row travels as one column, so its names cannot clash with those used here.
    marked = (docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(-1)).alias("holder"),
                          F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("blob_id"))
              .join(hits.hint("shuffle_hash"), ["holder", "blob_id"], "left"))
    cleaned = marked.select("row", F.when(F.col("found").isNotNull(), masked).alias("masked"))
    new = {"text": F.col("masked"), "n_chars": F.length("masked")}
    column = lambda name: F.col("row").getField(name)
    return cleaned.select(*[F.coalesce(new[c].cast(docs.schema[c].dataType), column(c)).alias(c) if c in new else column(c).alias(c)
                            for c in docs.columns])


def secret_findings(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Secrets in every document, with a digest of the base kinds' spans.

    Without ``ledger_path`` the run starts a new ledger.
    """
    docs = read(spark, tables_dir, "documents")
    versions = stored(addressed(docs).select("doc_id", "blob_id"), "versions")
    ledger = scan_unseen(docs, versions, ledger_path or f"{run_dir(spark, 'secret-ledger')}/ledger")
    found = F.coalesce("found", F.array().cast("array<struct<start:bigint,place:bigint,end:bigint,kind:string>>"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return (findings_by_version(versions, ledger).withColumn("found", found)
            .select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
                    F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined("found").alias("spans")))
