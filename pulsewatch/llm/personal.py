"""Find and mask personal data: e-mail and IP addresses, card and phone numbers.

Fixed formats are found by rule. A character-level tagger, trained on spans found so, adds
variants that the rules miss. It reads overlapping windows; each character's tag comes from
the window in which it lies furthest from an edge.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm.storage import bounded_sample
from pulsewatch.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
#: Every kind of personal data here holds a digit or an @; windows without one need no tagging.
TELLING = re.compile("[0-9@]")
WINDOW = 96
STEP = WINDOW // 2
#: Windows that the tagger is trained on.
SAMPLE_WINDOWS = 2_000
SYMBOLS = 100

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from each @ outwards, so that long runs of letters cost no retries."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def format_spans(text: str) -> list[Span]:
    """(kind number, start, end) of every span in a fixed format, by kind, then start."""
    spans = [(0, *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(x) < 4 and int(x) <= 255 for x in (part.lstrip("0") or "0" for part in m[0].split("."))):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((3, *m.span()))
    return spans


def _symbols(text: str) -> np.ndarray:
    """ASCII characters as themselves; other letters, spaces and the rest as one symbol each."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.where((codes >= 32) & (codes < 127), codes - 31, np.where(codes < 32, 96, 97)).astype(np.int64)


def _windows(text: str) -> np.ndarray:
    """Starts of the windows that hold a telling character; the first may begin before the text."""
    at = np.fromiter((m.start() for m in TELLING.finditer(text)), np.int64)
    number = at // STEP
    return (np.unique(np.concatenate([number, number - 1])) * STEP).astype(np.int64)


def _cut(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The windows' symbols; 0 outside the text."""
    padded = np.concatenate([np.zeros(STEP, np.int64), symbols, np.zeros(WINDOW, np.int64)])
    return padded[starts[:, None] + STEP + np.arange(WINDOW)]


def labelled_windows(docs: DataFrame, text: str = "text") -> DataFrame:
    """Windows of symbols and their tags, 0 outside, then begin and inside of each kind, from about
    ``SAMPLE_WINDOWS`` documents that a hash chooses."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, tags = [], []
            for value in batch.column(0):
                content = value.as_py()
                marks = np.zeros(len(content), np.int64)
                for kind, start, end in reversed(format_spans(content)):
                    marks[start:end] = 2 * kind + 2
                    marks[start] = 2 * kind + 1
                starts = _windows(content)
                symbols += [x.astype(np.uint8).tobytes() for x in _cut(_symbols(content), starts)]
                tags += [x.astype(np.uint8).tobytes() for x in _cut(marks, starts)]
            yield pa.RecordBatch.from_arrays([pa.array(symbols, pa.binary()), pa.array(tags, pa.binary())], ["symbols", "tags"])

    telling = docs.select(F.col(text).alias("text")).filter(F.col("text").rlike(TELLING.pattern))
    return bounded_sample(telling, "text", SAMPLE_WINDOWS).mapInArrow(rows, "symbols binary, tags binary")


def train(windows: DataFrame, rows: int = SAMPLE_WINDOWS) -> Tagger | None:
    """Fit the tagger on at most ``rows`` labelled windows, chosen by hash; None without any."""
    sample = windows.orderBy(F.xxhash64("symbols"), "symbols", "tags").limit(rows).collect()
    if not sample:
        return None
    stack = lambda name: np.stack([np.frombuffer(row[name], np.uint8) for row in sample]).astype(np.int64)
    tagger = Tagger(SYMBOLS, 2 * len(KINDS) + 1)
    tagger.fit(stack("symbols"), stack("tags"))
    return tagger


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans the tagger finds in each text, every character tagged by its most central window."""
    starts = [_windows(text) for text in texts]
    cut = [_cut(_symbols(text), s) for text, s in zip(texts, starts)]
    every = np.concatenate(cut) if cut else np.zeros((0, WINDOW), np.int64)
    tags = np.concatenate([np.zeros((0, WINDOW), np.int8), *[tagger.decode(every[i : i + 1024]) for i in range(0, len(every), 1024)]])
    found, done, quarter = [], 0, STEP // 2
    for text, first in zip(texts, starts):
        own = tags[done : done + len(first)]
        done += len(first)
        whole = np.zeros(len(text) + 2 * WINDOW, np.int8)
        for start, row in zip(first, own):
            whole[start + STEP + quarter : start + STEP + WINDOW - quarter] = row[quarter : WINDOW - quarter]
        whole = whole[STEP : STEP + len(text)]
        kind = (whole + 1) // 2
        edge = np.flatnonzero((np.diff(kind, prepend=0) != 0) | (whole % 2 == 1))
        spans = []
        for start, end in zip(edge, np.append(edge[1:], len(text))):
            if kind[start]:
                spans.append((int(kind[start]) - 1, int(start), int(end)))
        found.append(spans)
    return found


def _plausible(text: str, span: Span) -> bool:
    """A tagged span must be of its kind: an @ inside, four numbers up to 255, a card's check digit, or
    as many digits as a phone number has."""
    value = text[span[1] : span[2]]
    if span[0] == 0:
        return "@" in value[1:-1]
    if span[0] == 1:
        parts = re.findall("[0-9]+", value)
        return len(parts) == 4 and all(len(part) < 4 and int(part) <= 255 for part in parts)
    digits = re.sub("[^0-9]", "", value)
    return 13 <= len(digits) <= 19 and _luhn(digits) if span[0] == 2 else 7 <= len(digits) <= 15


def all_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans by format, and those that the tagger adds beside them."""
    telling = [i for i, text in enumerate(texts) if TELLING.search(text)]
    out: list[tuple[list[Span], list[Span]]] = [([], []) for _ in texts]
    tagged = tagged_spans([texts[i] for i in telling], tagger) if tagger else [[] for _ in telling]
    for i, spans in zip(telling, tagged):
        base = format_spans(texts[i])
        taken = np.zeros(len(texts[i]) + 1, bool)
        for _, start, end in base:
            taken[start:end] = True
        out[i] = (base, [s for s in spans if not taken[s[1] : s[2]].any() and _plausible(texts[i], s)])
    return out


def personal_spans(text: Column, tagger: Tagger | None) -> Column:
    """``array<struct<kind, start, end, by_format>>`` in code points, by kind, then start; end is
    exclusive. NULL and empty texts have none."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,by_format:boolean>>")
    def spans_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_format", pa.bool_())]))
        for texts in batches:
            rows = []
            for base, more in all_spans([x.as_py() or "" for x in texts], tagger):
                spans = sorted([(*s, True) for s in base] + [(*s, False) for s in more])
                rows.append([{"kind": KINDS[k], "start": a, "end": b, "by_format": f} for k, a, b, f in spans])
            yield pa.array(rows, kind)

    return spans_of(text)


def masked_text(text: Column, tagger: Tagger | None) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""

    @F.arrow_udf("string")
    def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = [x.as_py() for x in texts]
            out = []
            for value, (base, more) in zip(values, all_spans([v or "" for v in values], tagger)):
                parts, done = [], 0
                for start, end, kind in sorted((a, b, k) for k, a, b in base + more):
                    if start >= done:
                        parts += [value[done:start], f"[{KINDS[kind].upper()}]"]
                    done = max(done, end)
                out.append("".join(parts) + value[done:] if parts else value)
            yield pa.array(out, pa.string())

    return masked(text)


def mask_personal(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data masked in ``text``; other columns are unchanged, and NULL texts stay NULL."""
    return docs.withColumn(text, masked_text(F.col(text), train(labelled_windows(docs, text))))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every row of ``documents``: counts by format, a digest of those spans, and
    the list of all spans (kind:start:end)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", personal_spans(F.col("text"), train(labelled_windows(docs))).alias("s"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("s", lambda s: s["by_format"])
    count = lambda kind: F.size(F.filter("s", lambda s: s["by_format"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in KINDS], F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("s")).alias("spans")
    )
