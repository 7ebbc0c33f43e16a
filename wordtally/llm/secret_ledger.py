"""Secret scans that read every distinct text once per version of a rule.

The ledger is a table keyed by content: one row per scan of a blob (the SHA-256 of a text)
with the rule versions applied and what they found. A run adds rows only for pairs of blob
and rule version that the ledger lacks, then joins the findings back to every path and
historical version that holds the blob. Moved, copied and unchanged files cost no scan; a
changed rule is applied alone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.tables import map_column
from wordtally.session import path_exists

LEDGER_SCHEMA = ("blob binary, rules array<string>, "
                 "findings array<struct<rule:string,start:int,`end`:int>>")


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret; raise ``version`` with every change to it.

    Matches are taken leftmost first and do not overlap. Those whose group ``group`` is
    shorter than ``least`` characters are dropped and not tried again. If ``hints`` are given,
    every match holds one of these lower-case strings (in any case).
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1
    hints: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"

    def spans(self, text: str, lowered: str) -> list[tuple[int, int]]:
        if self.hints and not any(hint in lowered for hint in self.hints):
            return []
        return [m.span() for m in re.compile(self.pattern, re.ASCII).finditer(text)
                if len(m[self.group]) >= self.least]


RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]"""
                      r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6,
         hints=("passw", "secret", "token", "api")),
    Rule("access", 1, r"AKIA[A-Z0-9]+", least=20, hints=("akia",)),
    Rule("hex", 1, r"[0-9a-f]+", least=24),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----",
         hints=("private key",)),
    Rule("signed_token", 1, r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}",
         hints=("eyj",)),
)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The ledger at ``ledger_path``; empty where nothing was scanned yet."""
    if not path_exists(spark, ledger_path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def scan_versions(versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES,
                  path_col: str = "path", text_col: str = "text") -> DataFrame:
    """``(path_col, blob, findings)`` for every row of ``versions``, scanning only what is new.

    ``versions`` holds any number of historical versions of a path; a null text is an
    empty one. ``findings`` is an array of ``(kind, start, end)`` in code points, by start and
    then in the order of ``rules``; it is empty for a clean text. Repeated rows are kept, and
    null paths too.

    An interrupted run may leave part of its scans in the ledger. These are valid and are
    not repeated.
    """
    spark = versions.sparkSession
    text = F.coalesce(versions[text_col], F.lit(""))
    held = versions.select(versions[path_col].alias("__path"),
                           F.unhex(F.sha2(text, 256)).alias("blob"))
    keys = F.array(*[F.lit(r.key) for r in rules])

    known = read_ledger(spark, ledger_path).groupBy("blob").agg(
        F.array_distinct(F.flatten(F.collect_list("rules"))).alias("known"))
    unseen = (
        held.groupBy("blob").agg(F.min(F.struct("__path")).alias("first"))
        .join(known, "blob", "left")
        .select("blob", F.col("first.__path").alias("__path"),
                F.array_except(keys, F.coalesce("known", F.array().cast("array<string>")))
                .alias("rules"))
        .where(F.size("rules") > 0)
    )
    # One holder of each unseen blob: the texts are shuffled by path and blob, so that copies
    # under many paths do not meet in one task, and only the narrow side is hashed.
    texts = versions.select(versions[path_col].alias("__held"), text.alias("__text"),
                            F.unhex(F.sha2(text, 256)).alias("__blob"))
    chosen = texts.join(unseen.hint("shuffle_hash"), (F.col("__blob") == F.col("blob"))
                        & F.col("__held").eqNullSafe(F.col("__path")))
    _scan(chosen, rules).write.mode("append").parquet(ledger_path)

    found = (
        read_ledger(spark, ledger_path).select("blob", F.explode("findings").alias("f"))
        .where(F.col("f.rule").isin([r.key for r in rules]))
        .groupBy("blob").agg(F.collect_set("f").alias("f"))  # at most the spans of one text
    )
    place = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.key), F.lit(i))])
    ordered = F.transform(
        F.array_sort(F.transform("f", lambda x: F.struct(x["start"], place[x["rule"]], x["end"],
                                                         x["rule"]))),
        lambda x: F.struct(F.split_part(x["rule"], F.lit("@"), F.lit(1)).alias("kind"),
                           x["start"].alias("start"), x["end"].alias("end")))
    empty = F.array().cast("array<struct<kind:string,start:int,`end`:int>>")
    return (held.join(found, "blob", "left")
            .select(F.col("__path").alias(path_col), "blob",
                    F.coalesce(ordered, empty).alias("findings")))


def _scan(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows for ``texts`` (``__text``, ``blob`` and the ``rules`` to apply).

    Equal rows meet in one task, which scans the first and skips the others.
    """
    by_key = {r.key: r for r in rules}
    finding = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()),
                                  ("end", pa.int32())]))

    def start():
        scanned: set[bytes] = set()

        def findings(row: dict) -> list[dict] | None:
            if row["blob"] in scanned:
                return None
            scanned.add(row["blob"])
            text, lowered = row["text"], row["text"].lower()
            return [{"rule": key, "start": a, "end": b}
                    for key in row["rules"] for a, b in by_key[key].spans(text, lowered)]

        return lambda rows: [pa.array([findings(r) for r in rows.to_pylist()], type=finding)]

    once = texts.select("blob", "rules",
                        F.struct("blob", F.col("__text").alias("text"), "rules").alias("row"))
    schema = "findings array<struct<rule:string,start:int,`end`:int>>"
    return map_column(once, "row", schema, start, keep=["blob", "rules"]).where(
        "findings IS NOT NULL")
