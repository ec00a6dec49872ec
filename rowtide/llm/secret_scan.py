"""Incrementally scan all file versions for credentials, processing each blob once per rule.

Blobs (file contents) are content-addressed by SHA-256. A ledger records which rule versions have
been applied to each blob, along with the findings. A run scans only the (blob, rule) pairs missing
from the ledger, so apart from hashing, its cost scales with new blobs and changed rules. The ledger
stores offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm.frames import (
    passthrough_column,
    prefix_columns,
    text_or_empty,
    restore_columns,
)
from rowtide.operators.skew import salted_join
from rowtide.sources.files import Folder, materialize, materialize_counted

# With up to this many pending blobs, a broadcast semi join drops the rest before text is shuffled.
_BROADCAST_BLOBS = 200_000
_SPAN_FIELDS = "start long, secret_start long, end long"
_LEDGER_SCHEMA = f"blob binary, rules array<string>, spans array<struct<rule string, {_SPAN_FIELDS}>>"
_FINDINGS_SCHEMA = f"array<struct<kind string, {_SPAN_FIELDS}>>"


@dataclass(frozen=True)
class Rule:
    """A secret detection rule, defined by a Java regex that must not match the empty string.

    Matches are found left to right and do not overlap. The secret is capture group `group`, which
    must extend to the end of the match. Secrets shorter than `min_length` are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Version id derived from the rule definition, so editing a rule rescans all blobs."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Credentials with a standardized format.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class BlobLedger:
    """An append-only Parquet dataset of scan results.

    Entries are self-contained and duplicates are harmless, so interrupted or concurrent runs only
    cause redundant work.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self.path = spark, path
        Folder(spark, path).create()

    def entries(self) -> DataFrame:
        """Return one row per blob and scan: `blob`, the `rules` applied and the `spans` found."""
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self.path)

    def scan(
        self,
        versions: DataFrame,
        rules: Sequence[Rule] = DEFAULT_RULES,
        text: str = "text",
    ) -> DataFrame:
        """Update the ledger and return each row of `versions` with its `findings`.

        Drops the text column, keeps the others (such as path and revision), and appends `blob` and
        `findings`, replacing any existing columns with those names. Each finding has a `kind` and
        code point offsets: the match `start`, the `secret_start` and their shared exclusive `end`.
        Findings are sorted by start offset, then by rule order.

        Null text is treated as empty and has no findings. Texts are never truncated. Duplicate rows
        are preserved, and empty input returns an empty DataFrame.
        """
        if not rules or len({rule.version for rule in rules}) < len(rules):
            raise ValueError("give at least one rule, and none twice")
        content = text_or_empty(text)
        blob_hash = F.unhex(F.sha2(content, 256)).alias("blob")
        paths = materialize(
            prefix_columns(versions, blob=blob_hash).drop(passthrough_column(text)),
            "blob-paths",
        )
        pending, num_pending = materialize_counted(
            self._unseen(paths, rules), "unseen-blobs"
        )
        if num_pending:
            contents = versions.select(blob_hash, content.alias("text"))
            if num_pending <= _BROADCAST_BLOBS:
                contents = contents.join(
                    F.broadcast(pending.select("blob")), "blob", "left_semi"
                )
            deduplicated = contents.dropDuplicates(["blob"]).join(
                pending.hint("merge"), "blob"
            )
            _scan_contents(deduplicated, rules).write.parquet(self.path, mode="append")
        findings = materialize(self._findings(rules), "blob-findings")
        joined = salted_join(paths, findings, ["blob"], spread_by=[], how="left")
        output_columns = {
            "blob": F.lower(F.hex("blob")),
            "findings": F.coalesce("findings", F.array().cast(_FINDINGS_SCHEMA)),
        }
        return restore_columns(joined.withColumns(output_columns), *output_columns)

    def _unseen(self, paths: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return each `blob` that needs scanning, with the versions of its pending `rules`."""
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("met"))
        )
        required = F.lit([rule.version for rule in rules])
        return (
            paths.select("blob")
            .distinct()
            .join(scanned, "blob", "left")
            .select(
                "blob",
                F.coalesce(F.array_except(required, "met"), required).alias("rules"),
            )
            .filter(F.size("rules") > 0)
        )

    def _findings(self, rules: Sequence[Rule]) -> DataFrame:
        """Return the findings per blob for the given rule versions, omitting blobs with none."""
        versions = F.lit([rule.version for rule in rules])
        kinds = F.lit([rule.kind for rule in rules])

        def to_finding(span: Column) -> Column:
            kind = F.element_at(kinds, span["rank"]).alias("kind")
            return F.struct(
                kind, *(span[n].alias(n) for n in ("start", "secret_start", "end"))
            )

        sorted_spans = F.sort_array(
            F.collect_set(F.struct("start", "rank", "secret_start", "end"))
        )
        return (
            self.entries()
            .select("blob", F.inline("spans"))
            .withColumn("rank", F.array_position(versions, F.col("rule")).cast("int"))
            .filter(F.col("rank") > 0)
            .groupBy("blob")
            .agg(F.transform(sorted_spans, to_finding).alias("findings"))
        )


def _scan_contents(pending: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each (`blob`, `text`) row with its pending `rules` and return the ledger entries.

    Spark's regex functions return matches without offsets, so offsets are computed as a running sum
    of the distances between matches. The input is already partitioned by blob, so this needs no
    extra shuffle.
    """
    steps = F.flatten(F.array_compact(F.array(*map(_steps, rules))))
    matches = pending.select(
        "blob", "rules", F.posexplode_outer(steps).alias("number", "step")
    )
    running_window = Window.partitionBy("blob", "step.rule").orderBy("number")
    with_offsets = matches.withColumn(
        "end", F.sum("step.distance").over(running_window)
    )
    span = F.struct(
        "step.rule",
        (F.col("end") - F.col("step.length")).alias("start"),
        (F.col("end") - F.col("step.secret_length")).alias("secret_start"),
        "end",
    )
    return with_offsets.groupBy("blob", "rules").agg(
        F.collect_list(F.when(F.col("step.long_enough"), span)).alias("spans")
    )


def _steps(rule: Rule) -> Column:
    """Return each match's `length`, `secret_length` and end offset delta (`distance`)."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def measure_match(segment: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            (F.length(segment["gap"]) + F.length(segment["match"])).alias("distance"),
            F.length(segment["match"]).alias("length"),
            F.length(segment["secret"]).alias("secret_length"),
            (F.length(segment["secret"]) >= rule.min_length).alias("long_enough"),
        )

    should_scan = F.array_contains("rules", rule.version) & F.rlike(text, pattern)
    return F.when(should_scan, F.transform(segments, measure_match))
