"""Find credentials in texts with one automaton for all rules."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.automaton import Automaton
from panelkit.llm.storage import table


@dataclass(frozen=True)
class Rule:
    """What a kind of secret looks like: a beginning, then an open run of characters.

    The match takes all characters of ``run`` that follow; with fewer than ``least`` of
    them it is passed over as a whole. ``patient`` rules have no beginning, so the
    automaton itself waits for the length.
    """

    kind: str
    head: str
    run: str
    least: int
    any_case: bool = False

    @property
    def patient(self) -> bool:
        return not self.head

    @property
    def pattern(self) -> str:
        return f"{self.head}[{self.run}]" + (f"{{{self.least}}}+" if self.patient else "+")


RULES = (
    Rule("assign", """(password|passwd|secret|token|api_?key)["']? *[:=] *["']?""", "A-Za-z0-9+/_.=-", 12, any_case=True),
    Rule("access", "AKIA", "A-Z0-9", 14),
    Rule("hex", "", "0-9a-f", 16),
    Rule("github", "gh[pousr]_", "A-Za-z0-9", 36),
    Rule("slack", "xox[abprs]-", "A-Za-z0-9-", 20),
)
BASE_KINDS = ("assign", "access", "hex")


class Scanner:
    """Finds the leftmost matches of each rule that do not overlap, reading the bytes once."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.forward = Automaton([(r.pattern, r.any_case) for r in rules])
        self.heads = [None if r.patient else Automaton([(r.head, r.any_case)], backwards=True) for r in rules]

    def _start(self, rule: int, data: bytes, first: int, after: int) -> int:
        """Where the match begins whose run starts at ``first``, read backwards no further than ``after``."""
        head = self.heads[rule]
        if head is None:
            return first
        state, found = head.start, first
        for at in range(first - 1, after - 1, -1):
            state = head.table[state][data[at]]
            if head.final[state]:
                found = at
        return found

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule, end) of every match, in bytes, ordered."""
        table, final, first_final, state = self.forward.table, self.forward.final, self.forward.first_final, self.forward.start
        found: list[tuple[int, int, int]] = []
        running: dict[int, int] = {}  # rule -> where its run starts
        after = [0] * len(self.rules)

        def close(rule: int, end: int) -> None:
            first = running.pop(rule)
            if end - first >= self.rules[rule].least:
                found.append((self._start(rule, data, first, after[rule]), rule, end))
            after[rule] = end

        for at, byte in enumerate(data):
            following = table[state][byte]
            if following >= first_final or running:
                for rule in [r for r in running if r not in final[following]]:
                    close(rule, at)
                    state = table[state][256 + rule]  # it begins anew here
                following = table[state][byte]
                for rule in final[following]:
                    if rule not in running:
                        running[rule] = at + 1 - (self.rules[rule].least if self.rules[rule].patient else 1)
            state = following
        for rule in list(running):
            close(rule, len(data))
        return sorted(found)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Find the spans of credentials in every text.

    ``docs`` needs doc_id and text; other columns are ignored. Returns a row per input row:
    doc_id and spans, an array of (kind, start, end) ordered by start, then by the order of
    the rules. Positions count characters, the end is exclusive. Null and empty texts have
    no spans, repeated rows return repeatedly, and an empty table gives an empty result.
    """
    scanner = Scanner(rules)
    kind = "struct<kind:string,start:long,end:long>"
    fields = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for text in batch.column(1):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                here, at, chars = [], 0, 0
                for start, rule, end in scanner.scan(data):
                    chars += len(data[at:start].decode())
                    at = start
                    here.append({"kind": rules[rule].kind, "start": chars, "end": chars + len(data[start:end].decode())})
                spans.append(here)
            yield pa.record_batch([batch.column(0), pa.array(spans, pa.list_(fields))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(read, f"doc_id long, spans array<{kind}>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and a digest of the basic kinds, and all spans."""
    found = find_secrets(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
