"""Secret scans over every version of every file, each distinct content scanned once per rule version.

Contents are addressed by their SHA-256. A ledger records which content was scanned with which version
of which rule, and what was found. A scan looks only at pairs that the ledger lacks, adds them, and
joins the findings of all contents back to every path that holds them. All work is in DataFrame functions.

The ledger is a folder with two append-only tables: ``scanned`` (blob, rule) and ``findings`` (blob, rule,
start, end). ``rule`` is the rule's kind and version. Findings are written first, so a scan that breaks off
is repeated for contents not yet marked as scanned; readers drop findings written twice.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from encore.session import new_run_dir
from encore.sources.tables import materialize


@dataclass(frozen=True)
class SecretRule:
    """Leftmost matches of ``pattern`` whose group ``measured`` has ``least`` characters or more.

    ``hint`` is found in every text that holds such a match and passes over most others. Change
    ``version`` with the pattern: contents are then scanned again with this rule alone.
    """

    kind: str
    pattern: str
    hint: str
    measured: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}/{self.version}"


NAMED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]"""
PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
WEB_TOKEN = r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
PROVIDER_TOKEN = r"gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}"

BASE_RULES = (
    SecretRule("assign", f"{NAMED}+)", f"{NAMED}{{8}})", measured=2, least=8),
    SecretRule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{12}", least=16),
    SecretRule("hex", "[0-9a-f]+", "[0-9a-f]{32}", least=32),
)
RULES = BASE_RULES + (
    SecretRule("private_key", PRIVATE_KEY, PRIVATE_KEY),
    SecretRule("web_token", WEB_TOKEN, WEB_TOKEN),
    SecretRule("provider_token", PROVIDER_TOKEN, PROVIDER_TOKEN),
)

SCANNED = "blob binary, rule string"
FINDINGS = "blob binary, rule string, start long, end long"


def read_ledger(spark: SparkSession, ledger: str, table: str, schema: str) -> DataFrame:
    """A table of the ledger; one that no scan has written yet is empty."""
    try:
        return spark.read.schema(schema).parquet(posixpath.join(ledger, table)).distinct()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def match_pieces(text: Column, rule: SecretRule) -> Column:
    """For each match: the lengths of the text before it since the last match, of it, and of what is measured."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    matches = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    measured = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.measured)), F.length)
    pieces = F.arrays_zip(gaps.alias("gap"), matches.alias("match"), measured.alias("measured"))
    return F.transform(pieces, lambda p: F.struct(p["gap"].alias("gap"), p["match"].alias("match"),
                                                  (p["measured"] >= rule.least).alias("counts")))


def find_matches(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Findings of each rule in ``texts`` (blob, text, rules: keys of the rules to apply)."""
    found = F.array(*[
        F.struct(F.lit(r.key).alias("rule"),
                 F.when(F.array_contains("rules", r.key) & F.col("text").rlike(r.hint),
                        match_pieces(F.col("text"), r)).alias("pieces")) for r in rules])
    in_text = Window.partitionBy("blob", "rule").orderBy("i")
    # The split leaves one more gap than there are matches; it only closes the row of gaps.
    return (texts.select("blob", F.explode(found).alias("found")).where("found.pieces IS NOT NULL")
            .select("blob", "found.rule", F.posexplode("found.pieces").alias("i", "piece"))
            .withColumn("end", F.sum(F.expr("piece.gap + coalesce(piece.match, 0)")).over(in_text))
            .where("piece.counts").select("blob", "rule", (F.col("end") - F.col("piece.match")).alias("start"), "end"))


def blob_of(column: str) -> Column:
    """The address of a content; a null text is an empty one."""
    return F.unhex(F.sha2(F.coalesce(F.col(column), F.lit("")).cast("binary"), 256))


def scan_unseen(documents: DataFrame, blobs: DataFrame, ledger: str, rules: Sequence[SecretRule]) -> None:
    """Scan those contents of ``documents`` (text) that ``ledger`` lacks with a rule, and add them to it.

    ``blobs`` holds the addresses of the contents.
    """
    spark = documents.sparkSession
    done = read_ledger(spark, ledger, "scanned", SCANNED).groupBy("blob").agg(F.collect_set("rule").alias("done"))
    keys = F.array(*[F.lit(r.key) for r in rules])
    missing = F.when(F.col("done").isNull(), keys).otherwise(F.array_except(keys, "done"))
    unseen = materialize(blobs.distinct().join(done, "blob", "left").select("blob", missing.alias("rules"))
                         .where(F.size("rules") > 0), posixpath.join(new_run_dir(spark, "secret_scan"), "unseen"))
    # Contents scanned before are left out first, so that only new texts are shuffled.
    contents = (documents.select(blob_of("text").alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
                .join(unseen.select("blob"), "blob", "left_semi").dropDuplicates(["blob"]))
    find_matches(contents.join(unseen, "blob"), rules).write.mode("append").parquet(posixpath.join(ledger, "findings"))
    (unseen.select("blob", F.explode("rules").alias("rule"))
     .write.mode("append").parquet(posixpath.join(ledger, "scanned")))


def scan_secrets(documents: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Findings in every row of ``documents`` (doc_id, text), which may hold many versions of a path.

    Returns doc_id and ``findings``, an array of (start, order, end, kind) by start and then by the order of
    ``rules``; positions count code points and ``end`` is exclusive. A null text is an empty one. Rows
    with equal contents share one scan and each get its findings, repeated rows and rows without doc_id
    too. Other columns play no part. An empty table gives no rows.
    """
    spark = documents.sparkSession
    paths = materialize(documents.select("doc_id", blob_of("text").alias("blob")),
                        posixpath.join(new_run_dir(spark, "secret_scan"), "paths"))
    scan_unseen(documents, paths.select("blob"), ledger, rules)
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.key, i)])
    finding = F.struct("start", order[F.col("rule")].alias("order"), "end",
                       F.substring_index("rule", "/", 1).alias("kind"))
    found = (read_ledger(spark, ledger, "findings", FINDINGS).where(F.col("rule").isin([r.key for r in rules]))
             .groupBy("blob").agg(F.array_sort(F.collect_list(finding)).alias("findings")))
    none = F.array().cast(found.schema["findings"].dataType)
    return paths.join(found, "blob", "left").select("doc_id", F.coalesce("findings", none).alias("findings"))
