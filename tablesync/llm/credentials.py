"""Finding credentials in text: known forms by pattern, unknown ones because they look random.

A long token that mixes digits and letters is a candidate. Its encoding is
inferred from its characters, and three tests ask how far it is from random in
that encoding: evenly used alphabet (chi-squared), runs of capitals, small
letters and digits, and correlation of neighbours. Fisher's method joins them.

Ordinary names such as ``getUserById2`` can look random too, short ones most
often. So each candidate is compared with made-up names of its encoding and
length, and its p-value is the share of those that look as random. Over the
whole corpus, the Benjamini-Hochberg procedure then picks which candidates to
report, for each encoding and length on its own: of the reported ones, at most
the stated share is expected to be ordinary names.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.common import staged
from tablesync.sinks.workspace import Workspace

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG = re.compile(r"(?<!\S)\S{20,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
KINDS = ("assign", "access", "hex", "random")
#: Share of the tokens reported as random that may be ordinary names.
FALSE_DISCOVERIES = 0.05
#: Distances from random are counted in steps of this many per power of ten, up to 1e-30.
STEPS_PER_TEN, LEAST = 20, 30
#: Tokens are compared with names whose length is in the same class of this width; longer ones with the last class.
LENGTH_CLASS, LONGEST = 4, 64
#: Names made up for each encoding and length, and the share of them, most random first, that shapes the p-values.
NAMES_MADE, TAIL = 2000, 0.1
#: Words that names in programs, paths and addresses are made of.
NAME_WORDS = """
    all any array base batch build by cache case client close config convert count create data date default delete
    error event factory file filter first for format formatter from get group handle handler id image in index insert
    is item key last line list listener load manager map max message min model name new next not number of old on open
    order page parse path read report request response row run server service session set start stop store stream
    string sync table test time timestamp to token tree update url user utf value version view with write
""".split()

ENCODINGS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
}
_PLACES = {name: {c: i for i, c in enumerate(alphabet)} for name, alphabet in ENCODINGS.items()}
_KINDS = str.maketrans({c: "A" if c.isupper() else "a" if c.islower() else "0" if c.isdigit() else "-"
                        for alphabet in ENCODINGS.values() for c in alphabet})


def encoding_of(token: str) -> str:
    """The smallest alphabet that holds the token."""
    return next((name for name, places in _PLACES.items() if all(c in places for c in token)), "base64")


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


@lru_cache(maxsize=4096)
def _changes(encoding: str, n: int) -> tuple[float, float]:
    """Mean and deviation of how often neighbours in a random token differ in kind (capital, small letter, digit, sign)."""
    kinds = ENCODINGS[encoding].translate(_KINDS)
    shares = [kinds.count(k) / len(kinds) for k in set(kinds)]
    differ = 1 - sum(p * p for p in shares)
    twice = sum(p * (1 - p) ** 2 for p in shares)  # both neighbours of one character differ from it
    return (n - 1) * differ, math.sqrt((n - 1) * differ * (1 - differ) + 2 * (n - 2) * (twice - differ**2))


def randomness(token: str) -> float:
    """The joint p-value of the three tests; small if the token isn't random in its encoding."""
    encoding = encoding_of(token)
    places = _PLACES[encoding]
    values, n, size = [places[c] for c in token], len(token), len(places)
    used: dict[int, int] = {}
    for v in values:
        used[v] = used.get(v, 0) + 1
    statistic = sum(k * k for k in used.values()) * size / n - n
    spread = math.sqrt(2 * (size - 1) * (n - 1) / n)
    even = max(0.5 * math.erfc((statistic - size + 1) / spread / math.sqrt(2)), 1e-300)
    changes, mean, deviation = sum(map(str.__ne__, kinds := token.translate(_KINDS), kinds[1:])), *_changes(encoding, n)
    mixed = max(_two_sided((changes - mean) / deviation), 1e-300)
    middle = sum(values) / n
    power = sum((v - middle) ** 2 for v in values)
    serial = sum((x - middle) * (y - middle) for x, y in zip(values, values[1:])) / power if power else 1.0
    lagged = max(_two_sided(serial * math.sqrt(n)), 1e-300)
    half = -math.log(even) - math.log(mixed) - math.log(lagged)
    return math.exp(-half) * (1 + half + half * half / 2)


def distance(token: str) -> int:
    """Steps that ``randomness`` lies below 1; 0 for the most random tokens."""
    return int(-math.log10(max(randomness(token), 10.0**-LEAST)) * STEPS_PER_TEN)


def token_class(token: str) -> int:
    """A number for the token's encoding and length class."""
    return list(ENCODINGS).index(encoding_of(token)) * 100 + min(len(token), LONGEST) // LENGTH_CLASS


def made_up_name(encoding: str, length: int, rng: random.Random) -> str:
    """An ordinary name with a number in it, as programs, paths and time stamps have them, in the given encoding."""
    style, number_at = rng.choice(("camel", "Camel", "_", "-", "/")), rng.randrange(1, 5)
    parts: list[str] = []
    while sum(map(len, parts)) < length:
        word = rng.choice(NAME_WORDS)
        if len(parts) == number_at:
            word = str(rng.randrange(10 ** rng.randint(1, 4)))
        elif encoding == "hex":
            word = rng.choice(("a", "b", "c", "d", "e", "f", "00", "20", str(rng.randrange(1900, 2100))))
        elif encoding == "base32":
            word = word.upper()
        elif encoding == "base64" and (style == "Camel" or style == "camel" and parts):
            word = word.capitalize()
        parts += [word, style] if encoding == "base64" and len(style) == 1 else [word]
    return "".join(parts)[:length]


@lru_cache(maxsize=None)
def _tail(kind: int) -> tuple[float, float]:
    """Where the most random ``TAIL`` of made-up names of a class ends, and how steeply their share falls before it."""
    rng, encoding, low = random.Random(kind), list(ENCODINGS)[kind // 100], kind % 100 * LENGTH_CLASS
    far = sorted(distance(made_up_name(encoding, low + i % LENGTH_CLASS, rng)) + 1 for i in range(NAMES_MADE))
    own = far[:int(NAMES_MADE * TAIL) + 1]
    return own[-1], (len(own) - 1) / max(sum(math.log(own[-1] / x) for x in own), 1e-9)


def share_as_random(kind: int, step: int) -> float:
    """The share of ordinary names of a class that look as random as a token at ``step``, or 1 if over ``TAIL``.

    Few names are as random as keys are, so their share follows from how the
    shares fall among the others (a power law, by Hill's estimator).
    """
    end, slope = _tail(kind)
    return TAIL * ((step + 1) / end) ** slope if step + 1 <= end else 1.0


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every credential of a known form, in code points, ordered by start and kind."""
    lower, found = text.lower(), []
    if any(word in lower for word in ("password", "passwd", "secret", "token", "api")):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    for long in LONG.finditer(text):
        found += [(*m.span(), "hex") for m in HEX.finditer(text, *long.span()) if m.end() - m.start() >= 32]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, int, int]]:
    """Start, end, class and distance from random of long mixed tokens outside the known spans."""
    found = []
    for long in LONG.finditer(text):
        for m in CANDIDATE.finditer(text, *long.span()):
            token, (start, end) = m[0], m.span()
            mixed = any(c.isdigit() for c in token) and any(c.isalpha() for c in token)
            if mixed and not any(a < end and start < b for a, b, _ in known):
                found.append((start, end, token_class(token), distance(token)))
    return found


def joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan(documents: DataFrame) -> DataFrame:
    """Known spans and candidates of every whole text; a NULL text counts as empty."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [known_spans(t.as_py() or "") for t in batch["text"]]
            more = [candidates(t.as_py() or "", k) for t, k in zip(batch["text"], known)]
            named = lambda rows, names: [[dict(zip(names, r)) for r in row] for row in rows]
            span = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.string())])
            token = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("class", pa.int32()), ("step", pa.int32())])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(named(known, ("start", "stop", "kind")), pa.list_(span)),
                pa.array([hashlib.sha256(joined(k).encode()).hexdigest() for k in known], pa.string()),
                pa.array(named(more, ("start", "stop", "class", "step")), pa.list_(token)),
            ], names=["doc_id", "known", "base_sha256", "tokens"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        find, "doc_id long, known array<struct<start:int,stop:int,kind:string>>, base_sha256 string,"
              "tokens array<struct<start:int,stop:int,class:int,step:int>>")


def random_steps(scanned: DataFrame, level: float = FALSE_DISCOVERIES) -> dict[int, int]:
    """For each class of tokens the farthest step that is still reported as random (Benjamini-Hochberg)."""
    counts = scanned.select(F.explode("tokens").alias("t")).groupBy("t.class", "t.step").count().collect()
    last = {}
    for kind in {r["class"] for r in counts}:
        own = sorted((r["step"], r["count"]) for r in counts if r["class"] == kind)
        tests, nearer = sum(n for _, n in own), 0
        for step, n in own:
            nearer += n
            if share_as_random(kind, step) <= level * nearer / tests:
                last[kind] = step
    return last


def find_secrets(documents: DataFrame, workspace: Workspace, level: float = FALSE_DISCOVERIES) -> DataFrame:
    """Per document the number of spans of each known form, their digest, and all ``spans`` as ``kind:start:end``.

    ``level`` bounds the expected share of ordinary names among the tokens reported as random; at most ``TAIL``.
    """
    scanned = staged(scan(documents), workspace, "scanned")
    last = random_steps(scanned, level)
    limit = F.create_map(*(F.lit(x) for pair in {-1: -1, **last}.items() for x in pair))
    unknown = F.filter("tokens", lambda t: t["step"] <= F.coalesce(F.try_element_at(limit, t["class"]), F.lit(-1)))
    order = F.array(*(F.lit(k) for k in KINDS))
    placed = F.array_sort(F.concat(
        F.transform("known", lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias(
            "rank"), s["stop"].alias("stop"))),
        F.transform(unknown, lambda t: F.struct(t["start"].alias("start"), F.lit(len(KINDS)).cast("long").alias(
            "rank"), t["stop"].alias("stop")))))
    number = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scanned.select(
        "doc_id", *(number(k) for k in KINDS[:3]), "base_sha256",
        F.array_join(F.transform(placed, lambda s: F.concat_ws(
            ":", F.element_at(order, s["rank"].cast("int")), s["start"].cast("string"), s["stop"].cast("string"))),
            ",").alias("spans"))
