"""Secret scans over a ledger of blobs.

Every text is addressed by the SHA-256 of its content, so each version of a
document is scanned once however many paths hold it.  The ledger records which
rule versions have seen which blob; a run scans only the pairs it lacks, and
joins the findings back to all paths.  A changed rule gets a new version and is
run over old blobs without repeating the other rules.

Everything runs as Spark SQL expressions: the places of matches follow from the
lengths of the matches and of the pieces between them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.tables import read_table, unused_name
from spendlens.session import path_exists, shared_folder


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    # A run of these characters matches as a whole or not at all, so the length can stand in the pattern.
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

SPAN = "struct<start:int,rank:int,end:int,kind:string>"
LEDGER_SCHEMA = f"blob string, rules array<string>, spans array<{SPAN}>"


def find_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Leftmost non-overlapping matches of a rule as (start, rank, end, kind), in code points, end exclusive."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, 0)
    parts = F.regexp_extract_all(text, pattern, rule.group) if rule.group else whole
    matches = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), whole.alias("whole"), parts.alias("part"))

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["before"])
        end = start + F.length(match["whole"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(F.length(match["part"]) >= rule.least, F.array(span)).otherwise(F.array().cast(f"array<{SPAN}>"))
        return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    found = F.aggregate(
        F.slice(matches, 1, F.size(whole)), F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"]
    )
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


class SecretLedger:
    """Findings by blob and rule version, kept as Parquet in one folder."""

    def __init__(self, spark: SparkSession, folder: str, rules: tuple[SecretRule, ...] = RULES):
        self.spark, self.folder, self.rules = spark, folder, rules

    def entries(self) -> DataFrame:
        """All rows of the ledger; none if nothing has been scanned yet."""
        if not path_exists(self.spark, self.folder):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.folder)

    def scan(self, texts: DataFrame) -> None:
        """Scan the distinct values of column ``text`` for the rules that have not seen them."""
        blobs = texts.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256)).dropDuplicates(["blob"])
        if path_exists(self.spark, self.folder):
            seen = self.entries().groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
            blobs = blobs.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
        else:
            blobs = blobs.withColumn("seen", F.array().cast("array<string>"))
        todo = F.array_except(F.array(*[F.lit(r.key) for r in self.rules]), "seen")
        none = F.array().cast(f"array<{SPAN}>")
        found = [
            F.when(F.array_contains("rules", r.key), find_spans(F.col("text"), r, rank)).otherwise(none) for rank, r in enumerate(self.rules)
        ]
        new = blobs.withColumn("rules", todo).where(F.size("rules") > 0).select("blob", "rules", F.concat(*found).alias("spans"))
        new.write.mode("append").parquet(self.folder)

    def findings(self) -> DataFrame:
        """``blob`` and the sorted ``spans`` of the current rule versions, for blobs that have any."""
        current = F.create_map(*[F.lit(x) for r in self.rules for x in (r.kind, r.key)])
        # A row's spans belong to the rule versions it was scanned for.
        kept = F.filter("spans", lambda s: F.array_contains(F.col("rules"), current[s["kind"]]))
        return (
            self.entries()
            .select("blob", kept.alias("spans"))
            .where(F.size("spans") > 0)
            .groupBy("blob")
            .agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
        )


def scan_secrets(docs: DataFrame, ledger: SecretLedger) -> DataFrame:
    """Scan what the ledger has not seen of ``docs`` and add ``secret_spans`` to every row.

    ``docs`` needs ``text``; null counts as empty.  All rows and columns stay.
    The spans are sorted by start, then by the order of the rules; a row without
    secrets has an empty array.
    """
    ledger.scan(docs)
    docs = docs.drop("secret_spans")
    key = unused_name(docs, "secret_blob")
    rows = docs.withColumn(key, F.sha2(F.coalesce("text", F.lit("")), 256))
    found = ledger.findings().select(F.col("blob").alias(key), F.col("spans").alias("secret_spans"))
    return (
        rows.join(found, key, "left")
        .withColumn("secret_spans", F.coalesce("secret_spans", F.array().cast(f"array<{SPAN}>")))
        .drop(key)
    )


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in square brackets; overlapping spans become one."""

    def step(state: Column, span: Column) -> Column:
        gap = text.substr(state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        label = F.when(span["start"] >= state["at"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], gap, label).alias("out"))

    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(spans, state, step, lambda s: F.concat(s["out"], text.substr(s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def new_ledger(spark: SparkSession) -> SecretLedger:
    """An empty ledger in a folder of its own below the cluster's shared folder."""
    return SecretLedger(spark, f"{shared_folder(spark)}/secret_ledger_{uuid.uuid4().hex}")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every row of ``documents``: counts by kind, their places, and a digest of these."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_secrets(docs, new_ledger(spark)).drop("text")
    places = F.transform("secret_spans", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))

    def count(kind: str) -> Column:
        return F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("bigint")

    return found.withColumn("spans", F.concat_ws(",", places)).select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2("spans", 256).alias("base_sha256"),
        "spans",
    )
