"""Secrets in texts: fixed patterns, and formats learned by grammar inference.

The credentials that the patterns find are written into prefix trees.  Merging
tree states whose next symbols have compatible frequencies gives a probabilistic
automaton for each kind of credential and one for ordinary long tokens.  A
token that a credential automaton explains far better is a secret too.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap import session as S
from tastemap.llm.common import slices, stored, text_rows
from tastemap.operators.ranking import top_k_per_group

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]{16,}"), re.compile(r"[0-9a-f]{24,}")
LOOSE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Distinct values an automaton learns from, lowest hash first; confidence of the merge test.
MAX_EXAMPLES, ALPHA = 300, 0.05
#: Natural-log odds against an ordinary token from which a token counts as a secret.
LEAST_ODDS = 6.0
_SYMBOLS = str.maketrans({**dict.fromkeys("0123456789", "9"), **dict.fromkeys("abcdef", "f"), **dict.fromkeys("ghijklmnopqrstuvwxyz", "z"), **dict.fromkeys("ABCDEF", "F"), **dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", "Z")})


class FormatAutomaton:
    """Probabilistic automaton inferred from examples by merging prefix-tree states."""

    def __init__(self, examples: list[str]):
        self.visits, self.ends, self.moves = [0], [0], [{}]  # moves: symbol -> [state, count]
        for text in examples:
            state = 0
            self.visits[0] += 1
            for symbol in text.translate(_SYMBOLS):
                if symbol not in self.moves[state]:
                    self.moves[state][symbol] = [len(self.moves), 0]
                    self.visits.append(0), self.ends.append(0), self.moves.append({})
                self.moves[state][symbol][1] += 1
                state = self.moves[state][symbol][0]
                self.visits[state] += 1
            self.ends[state] += 1
        self._merge_states()

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        return bool(n and m) and abs(a / n - b / m) > math.sqrt(0.5 * math.log(2 / ALPHA)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _compatible(self, a: int, b: int) -> bool:
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            if self._differ(self.ends[a], self.visits[a], self.ends[b], self.visits[b]):
                return False
            for symbol in self.moves[a].keys() | self.moves[b].keys():
                (x, n), (y, m) = self.moves[a].get(symbol, (None, 0)), self.moves[b].get(symbol, (None, 0))
                if self._differ(n, self.visits[a], m, self.visits[b]):
                    return False
                if x is not None and y is not None and x != y:
                    waiting.append((x, y))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to state ``a``."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for symbol, (y, m) in self.moves[b].items():
                if symbol in self.moves[a]:
                    self.moves[a][symbol][1] += m
                    waiting.append((self.moves[a][symbol][0], y))
                else:
                    self.moves[a][symbol] = [y, m]

    def _merge_states(self) -> None:
        kept = [0]
        while True:
            frontier = next(((q, s, x) for q in kept for s, (x, _) in sorted(self.moves[q].items()) if x not in kept), None)
            if frontier is None:
                return
            q, symbol, state = frontier
            into = next((k for k in kept if self._compatible(k, state)), None)
            if into is None:
                kept.append(state)
            else:
                self.moves[q][symbol][0] = into
                self._fold(into, state)

    def log_likelihood(self, text: str) -> float:
        """Log-probability of the text's format, its end included; what was never seen counts a thousandth."""
        state, total = 0, 0.0
        for symbol in text.translate(_SYMBOLS):
            step = self.moves[state].get(symbol) if state is not None else None
            total += math.log(max(step[1] / self.visits[state], 1e-3)) if step else math.log(1e-3)
            state = step[0] if step else state
        return total + math.log(max(self.ends[state] / self.visits[state], 1e-3) if self.visits[state] else 1e-3)


def secret_odds(value: str, kinds: dict[str, FormatAutomaton], ordinary: FormatAutomaton) -> float:
    """Log odds that some kind of credential, and not an ordinary token, has this format."""
    return max(a.log_likelihood(value) for a in kinds.values()) - ordinary.log_likelihood(value)


def learn_formats(examples: dict[str, list[str]]) -> tuple[dict[str, FormatAutomaton], FormatAutomaton]:
    """Automata of the credential kinds, and that of ordinary tokens from the unlabelled ones (``format``).

    Some unlabelled tokens are secrets themselves, and many of them would teach the
    ordinary automaton their format.  So those that a credential automaton explains
    better are set aside and it learns again, until no more are.
    """
    kinds = {k: FormatAutomaton(v) for k, v in sorted(examples.items()) if k != "format"}
    tokens = examples.get("format", [])
    while True:
        ordinary = FormatAutomaton(tokens)
        left = [t for t in tokens if secret_odds(t, kinds, ordinary) <= 0] if kinds else tokens
        if len(left) == len(tokens):
            return kinds, ordinary
        tokens = left


def pattern_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Base secrets as (kind, start, end, value), by start and then in the order of ``KINDS``."""
    found = []
    low = text.lower()
    if any(k in low for k in KEYWORDS):
        found += [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())])
SPAN_SQL = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"


def _candidates(batches):
    for part, texts in slices(batches):
        base, loose = [], []
        for text in texts:
            spans = pattern_spans(text)
            base.append([dict(zip(("kind", "start", "end", "value"), s, strict=True)) for s in spans])
            rest = [m for m in LOOSE.finditer(text) if not m[0].isalpha() and any(map(str.isdigit, m[0]))]
            loose.append([{"kind": "format", "start": m.start(), "end": m.end(), "value": m[0]} for m in rest if all(m.end() <= s[1] or m.start() >= s[2] for s in spans)])
        yield pa.RecordBatch.from_pydict({"id": part.column("id"), "base": pa.array(base, pa.list_(SPAN)), "loose": pa.array(loose, pa.list_(SPAN))})


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text: id, base (pattern spans), spans (with those the formats add), covered.

    Positions are code points, ends exclusive; ``covered`` joins overlapping
    spans, ready for masking.  Null and empty texts have none.  Without examples
    of credentials nothing is added to the patterns.
    """
    spark = docs.sparkSession
    S.ship_package(spark)
    kind = docs.schema[id_col].dataType.simpleString()
    found = stored(text_rows(docs, id_col, text_col).mapInArrow(_candidates, f"id {kind}, base {SPAN_SQL}, loose {SPAN_SQL}"), "secret-candidates")
    values = found.select(F.explode(F.concat("base", "loose")).alias("s")).select("s.kind", "s.value").distinct()
    # The values of a kind are cut in parts first, so that no kind lands in one task.
    order = [F.xxhash64("value"), F.col("value")]
    values = top_k_per_group(values.withColumn("part", F.pmod(F.xxhash64("value"), F.lit(64))), ["kind", "part"], order, MAX_EXAMPLES)
    examples: dict[str, list[str]] = {}
    for r in top_k_per_group(values, ["kind"], order, MAX_EXAMPLES).orderBy("kind", "pos").collect():
        examples.setdefault(r.kind, []).append(r.value)
    formats = spark.sparkContext.broadcast(learn_formats(examples))

    def decide(batches):
        kinds, ordinary = formats.value
        for part in batches:
            everything, covered = [], []
            for base, loose in zip(part.column("base").to_pylist(), part.column("loose").to_pylist(), strict=True):
                added = [s for s in loose if kinds and secret_odds(s["value"], kinds, ordinary) >= LEAST_ODDS]
                spans = sorted(base + added, key=lambda s: (s["start"], (*KINDS, "format").index(s["kind"])))
                joined: list[dict] = []
                for s in spans:
                    if joined and s["start"] < joined[-1]["end"]:
                        joined[-1]["end"] = max(joined[-1]["end"], s["end"])
                    else:
                        joined.append({"start": s["start"], "end": s["end"]})
                everything.append(spans)
                covered.append(joined)
            yield pa.RecordBatch.from_pydict({"id": part.column("id"), "base": part.column("base"), "spans": pa.array(everything, pa.list_(SPAN)), "covered": pa.array(covered, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})

    return found.mapInArrow(decide, f"id {kind}, base {SPAN_SQL}, spans {SPAN_SQL}, covered array<struct<start:bigint,end:bigint>>").withColumnRenamed("id", id_col)


def masked(text, covered, mask: str = "[secret]"):
    """The text column with every covered span replaced, from the last to the first."""
    cut = lambda t, s: F.concat(F.substring(t, F.lit(1), s.start.cast("int")), F.lit(mask), F.substring(t, (s.end + 1).cast("int"), F.length(t)))
    return F.aggregate(F.reverse(covered), text, cut)
