"""Secret scans: patterns for known kinds, and a linear-chain conditional random field for the rest.

The field tags each word as outside, beginning or inside a secret from its
shape, its neighbours and features of the whole file, and the best sequence of
tags is found by the Viterbi algorithm. Words also end at quotes, brackets and
the marks between names and values, so each value of minified JSON, a query
string or a connection string is a word of its own. It learns from the secrets that the
patterns find and from secrets that are made up and set between the words of
real texts under names that the patterns do not know.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimdesk.llm.stored import stored
from claimdesk.llm.words import hashes, mix, slices, small_batches, string_bytes, words

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Any text that one of the patterns can match also matches this one.
HINT = r"[0-9a-f]{16}|AKIA[A-Z0-9]{14}|(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]"
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "model")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
QUOTES, BRACKETS = "\"'`", "(){}[]<>,;&|?\\"
#: Marks that end a word as white space does.
MARKS = QUOTES + BRACKETS + "=:"
BLANKS = str.maketrans(MARKS, " " * len(MARKS))
#: Where a value ends, by the quote before it; a value without one also ends at brackets and commas.
ENDS = {quote: re.compile(rf"[\x20\x09-\x0D]|\\?{quote}|\Z") for quote in QUOTES}
ENDS[""] = re.compile(r"""[\x20\x09-\x0D"'`(){}\[\]<>,;&|\\]|\Z""")
BREAK = re.compile(r"""[\x20\x09-\x0D"'`]""")

#: Documents that the field learns from, at most; chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: Word windows that the driver trains on, at most.
TRAINING_WINDOWS = 6_000
WINDOW = 25
SLOTS = 1 << 18
N_FEATURES = 9
#: Names for made-up secrets; the patterns know the first two, but not every value.
NAMES = ("password", "passwd", "pwd", "auth", "credential", "private_key", "access_key", "client_id", "session", "signature", "bearer")
#: Names of settings that are no secrets.
PLAIN_NAMES = ("title", "server", "colour", "lang", "status", "author", "page", "name", "place", "type")
#: How settings are written: before the first name, between name and value, after a value, between settings.
FORMS = ((" ", ' = "', '"', " "), (" ", ": ", "", " "), (" ", " = ", "", " "), (' {"', '":"', '"', ',"'),
         (' {"', '": "', '"', ', "'), (" ", "=", "", "&"), (" ", "=", "", ";"))


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the value) of each known secret, in the order of KINDS."""
    found = [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]


def _in(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_DIGIT, _UPPER = _in("0123456789"), _in("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LOWER, _JOIN = _in("abcdefghijklmnopqrstuvwxyz"), _in("+/_.=-")
_ASSIGN, _QUOTE, _BETWEEN = _in("=:"), _in(QUOTES), _in(MARKS + " \t\n\v\f\r")
_BLANKED = np.where(_in(MARKS), ord(" "), np.arange(256)).astype(np.uint8)


def _shapes(found) -> np.ndarray:
    """A code for the length of each word, its kinds of characters and how often digits and letters alternate."""
    size = np.diff(found.at)
    digits, upper, lower, joins = (found.count_bytes(flags) for flags in (_DIGIT, _UPPER, _LOWER, _JOIN))
    turns = np.zeros(len(found.data) + 1, np.int64)
    if len(found.data):
        kind = _DIGIT[found.data]
        np.cumsum(kind[1:] != kind[:-1], out=turns[1:-1])
        turns[-1] = turns[-2]
    turns = turns[np.maximum(found.at[1:] - 1, found.at[:-1])] - turns[found.at[:-1]]
    code = np.searchsorted([4, 8, 12, 16, 24, 40], size, side="right")
    for part, steps in ((digits, [1, 4, 9]), (upper, [1, 2, 5]), (lower, [1, 5]), (joins, [1, 3]),
                        (size - digits - upper - lower - joins, [1, 3]), (turns, [2, 4, 8])):
        code = code * 4 + np.searchsorted(steps, part, side="right")
    return mix(code.astype(np.uint64))


def _gaps(data: np.ndarray, at: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """What stands before each word of the texts: 1 for a mark that gives a value, plus 2 for a quote."""
    inside = ~_BETWEEN[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    begins[edges], ends[edges - 1] = inside[edges], inside[edges - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    since = at[rows]
    since[1:] = np.maximum(since[1:], ends[:-1])
    out = np.zeros(len(begins), np.uint64)
    for value, flags in ((1, _ASSIGN), (2, _QUOTE)):
        seen = np.concatenate(([0], np.cumsum(flags[data])))
        out += np.uint64(value) * (seen[begins] > seen[since]).astype(np.uint64)
    return out


def word_features(texts: pa.Array, files: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's words begin, and N_FEATURES weight slots for each word.

    ``files`` has a hash of what is known of each text's file.
    """
    data, at = string_bytes(texts)
    found = words(pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(at.astype(np.int32)), pa.py_buffer(_BLANKED[data])), lower=False)
    shape, name = _shapes(found), hashes(*string_bytes(pc.ascii_lower(found.strings)))
    row = found.rows
    gap = mix(_gaps(data, at, row) + np.uint64(1))

    def beside(values: np.ndarray, step: int) -> np.ndarray:
        out = np.zeros_like(values)
        if len(values) > 1:
            source, target = (slice(None, -1), slice(1, None)) if step < 0 else (slice(1, None), slice(None, -1))
            out[target] = np.where(row[target] == row[source], values[source], np.uint64(0))
        return out

    before, after = beside(name, -1) ^ gap, beside(name, 1)
    parts = [name, shape, before, after, beside(shape, -1), beside(shape, 1),
             shape ^ (before * np.uint64(3)), shape ^ (files[row] * np.uint64(5)), shape ^ gap]
    slots = np.empty((len(name), N_FEATURES), np.uint32)
    for k, part in enumerate(parts):
        slots[:, k] = mix(part + np.uint64(k + 1)) & np.uint64(SLOTS - 1)
    return found.first, slots


def file_codes(texts: pa.Array, langs: pa.Array) -> np.ndarray:
    """A hash of each file's language and of how much it looks like code or settings."""
    data, at = string_bytes(texts)
    marks = np.concatenate(([0], np.cumsum(_in("={};")[data])))
    share = (marks[at[1:]] - marks[at[:-1]]) / np.maximum(np.diff(at), 1)
    level = np.searchsorted([1e-9, 0.002, 0.02], share, side="right").astype(np.uint64)
    return mix(hashes(*string_bytes(pc.fill_null(langs.cast(pa.string()), ""))) + level)


@dataclass
class Tagger:
    """Weights of the field: a row for each slot, and a score for each pair of tags in a row."""

    slots: np.ndarray
    pairs: np.ndarray

    def secrets(self, first: np.ndarray, features: np.ndarray) -> list[tuple[int, int, int]]:
        """(text, first word, last word) of each secret in the best sequence of tags.

        A word whose score for "outside" leads by more than any two pair scores
        can make good is outside in the best sequence, so the sequence is
        decoded exactly from the stretches between such words.
        """
        score = np.zeros((len(features), 3), np.float32)
        for k in range(N_FEATURES):
            score += self.slots[features[:, k]]
        lead = score[:, 0] - np.maximum(score[:, 1], score[:, 2])
        open_ = np.flatnonzero(lead <= 2 * np.ptp(self.pairs) + 1e-3)
        if not len(open_):
            return []
        row = np.searchsorted(first, open_, side="right") - 1
        cuts = np.flatnonzero((np.diff(open_) > 1) | (np.diff(row) > 0)) + 1
        out = []
        for stretch, text in zip(np.split(open_, cuts), row[np.concatenate(([0], cuts))], strict=True):
            tags = best_tags(score[stretch], self.pairs)
            begins = [k for k, tag in enumerate(tags) if tag and (tag == 1 or not k or not tags[k - 1])]
            for k in begins:
                end = k
                while end + 1 < len(tags) and tags[end + 1] == 2:
                    end += 1
                out.append((int(text), int(stretch[k] - first[text]), int(stretch[end] - first[text])))
        return out


def best_tags(score: np.ndarray, pairs: np.ndarray) -> list[int]:
    """The Viterbi algorithm between two words that are outside."""
    total, back = score[0] + pairs[0], []
    for row in score[1:]:
        step = total[:, None] + pairs
        back.append(step.argmax(0))
        total = step.max(0) + row
    tags = [int((total + pairs[:, 0]).argmax())]
    for choice in reversed(back):
        tags.append(int(choice[tags[-1]]))
    return tags[::-1]


def fit_tagger(features: np.ndarray, tags: np.ndarray, steps: int = 60, rate: float = 1.0) -> Tagger:
    """Raise the likelihood of the tags of equally long word windows; tag -1 marks padding."""
    tagger = Tagger(np.zeros((SLOTS, 3), np.float32), np.zeros((3, 3), np.float32))
    if not len(features):
        tagger.slots[:, 0] = 1
        return tagger
    n, length = tags.shape
    real = tags >= 0
    truth = np.where(real, tags, 0)
    wanted = np.eye(3)[truth]
    squares, pair_squares = np.full((SLOTS, 3), 10.0), np.full((3, 3), 10.0)
    flat = features.reshape(-1, N_FEATURES)
    wanted_pairs = np.zeros((3, 3))
    np.add.at(wanted_pairs, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
    # From the common chances of tags, the features only have to learn what differs.
    usual = (np.log((wanted[real].sum(0) + 1) / (real.sum() + 3)) / N_FEATURES).astype(np.float32)
    tagger.slots += usual
    for _ in range(steps):
        score = tagger.slots[features].sum(2).astype(float)
        score[~real] = (0, -50, -50)
        step = np.exp(tagger.pairs.astype(float))
        local = np.exp(score - score.max(2, keepdims=True))
        ahead, behind = np.empty_like(local), np.empty_like(local)
        ahead[:, 0] = local[:, 0] * step[0]
        behind[:, -1] = step[:, 0]
        for t in range(1, length):
            ahead[:, t] = (ahead[:, t - 1] @ step) * local[:, t]
            ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
        for t in range(length - 2, -1, -1):
            behind[:, t] = (behind[:, t + 1] * local[:, t + 1]) @ step.T
            behind[:, t] /= behind[:, t].sum(1, keepdims=True)
        share = ahead * behind
        share /= share.sum(2, keepdims=True)
        both = ahead[:, :-1, :, None] * step * (local * behind)[:, 1:, None, :]
        both /= both.sum((2, 3), keepdims=True)
        error = np.where(real[..., None], wanted - share, 0).reshape(-1, 3)
        gradient = np.zeros((SLOTS, 3))
        for k in range(N_FEATURES):
            for tag in range(3):
                gradient[:, tag] += np.bincount(flat[:, k], error[:, tag], SLOTS)
        gradient -= 0.05 * (tagger.slots - usual)
        pair_gradient = wanted_pairs - both.sum((0, 1)) - 0.05 * tagger.pairs
        squares += gradient ** 2
        pair_squares += pair_gradient ** 2
        tagger.slots += (rate * gradient / np.sqrt(squares)).astype(np.float32)
        tagger.pairs += (rate * pair_gradient / np.sqrt(pair_squares)).astype(np.float32)
    return tagger


def _made_up_value(random: np.random.Generator) -> str:
    letters = ("0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
               "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "abcdefghijklmnopqrstuvwxyz",
               "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789!?$%*#@^~")[random.integers(5)]
    return "".join(random.choice(list(letters), random.integers(8, 48)))


def _with_made_up_secrets(text: str, seed: int) -> tuple[str, list[tuple[int, int]]]:
    """The text with some settings between two of its words, and where the values of the secret ones stand.

    The first or second of the settings is an invented secret; others are
    secrets too or have words of the text as values.
    """
    random = np.random.default_rng(seed)
    spaces = [m.start() for m in re.finditer(" ", text[:5000])] or [len(text)]
    at = len(text) if random.random() < 0.2 else spaces[random.integers(len(spaces))]
    opening, gives, closes, between = FORMS[random.integers(len(FORMS))]
    plain = re.findall(r"\w+", text[:5000]) or ["blue"]
    sure, made, spans = random.integers(2), opening, []
    for k in range(random.integers(sure + 1, 5)):
        secret = k == sure or random.random() < 0.5
        names = NAMES if secret else PLAIN_NAMES
        value = _made_up_value(random) if secret else plain[random.integers(len(plain))]
        made += between * (k > 0) + names[random.integers(len(names))] + gives
        if secret:
            spans.append((at + len(made), at + len(made) + len(value)))
        made += value + closes
    return text[:at] + made + text[at:], spans


def _training_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        ids = batch.column("doc_id").to_pylist()
        texts, values = pc.fill_null(batch.column("text"), "").to_pylist(), []
        for k, text in enumerate(texts):
            extra = []
            if ids[k] % 8 == 0:
                text, extra = _with_made_up_secrets(text, ids[k] & 0xFFFFFFFF)
                texts[k] = text
            values.append(extra + [(value, end) for _, _, end, value in pattern_spans(text)])
        strings = pa.array(texts, pa.string())
        first, features = word_features(strings, file_codes(strings, batch.column("lang")))
        rows = []
        for k, (text, spans) in enumerate(zip(texts, values, strict=True)):
            n = int(first[k + 1] - first[k])
            tags = np.zeros(n, np.int8)
            # Last words have no neighbour after them, so each text also shows how it ends.
            middles = [int(mix(np.array([ids[k]], np.int64).view(np.uint64))[0] % np.uint64(n)), n - 1] if n else []
            if spans:
                places = np.array([m.span() for m in WORD.finditer(text.translate(BLANKS))]).reshape(-1, 2)
                for start, end in spans:
                    hit = np.flatnonzero((places[:, 0] < end) & (places[:, 1] > start))
                    tags[hit] = 2
                    tags[hit[:1]] = 1
                    middles += hit[:1].tolist()
            for middle in dict.fromkeys(middles):
                begin = max(0, min(middle - WINDOW // 2, n - WINDOW))
                chosen = np.zeros((WINDOW, N_FEATURES), np.uint32)
                held = np.full(WINDOW, -1, np.int8)
                size = min(n, WINDOW)
                chosen[:size] = features[first[k] + begin:first[k] + begin + size]
                held[:size] = tags[begin:begin + size]
                rows.append((ids[k], middle, bool((held > 0).any()), chosen.tobytes(), held.tobytes()))
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("doc_id", "at", "secret", "features", "tags"), row, strict=True)) for row in rows],
            pa.schema([("doc_id", pa.int64()), ("at", pa.int64()), ("secret", pa.bool_()),
                       ("features", pa.binary()), ("tags", pa.binary())]))


def _with_lang(documents: DataFrame) -> DataFrame:
    lang = F.col("lang").cast("string") if "lang" in documents.columns else F.lit("")
    return documents.select("doc_id", "text", lang.alias("lang"))


def train_tagger(documents: DataFrame, most_rows: int = TRAINING_ROWS) -> Tagger:
    """Fit the field on windows of a bounded sample of documents; half of them hold a secret where there are enough."""
    small_batches(documents.sparkSession)
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    sample = _with_lang(documents).join(F.broadcast(chosen), "doc_id", "left_semi")
    windows = stored(sample.mapInArrow(
        _training_windows, "doc_id long, at long, secret boolean, features binary, tags binary"), "tag-windows")
    rows = pd.concat([windows.filter(F.col("secret") == kind).orderBy(F.xxhash64("doc_id", "at"), "doc_id", "at")
                      .limit(TRAINING_WINDOWS // 2).toPandas() for kind in (True, False)])
    shape = (len(rows), WINDOW)
    features = np.frombuffer(b"".join(rows["features"]), np.uint32).reshape(*shape, N_FEATURES)
    return fit_tagger(features, np.frombuffer(b"".join(rows["tags"]), np.int8).reshape(shape))


def value_span(text: str, begin: int, end: int) -> tuple[int, int]:
    """Where the value that holds a word begins and ends: all between its quotes, or up to a mark that ends it."""
    start = begin
    while start and text[start - 1] in BRACKETS:
        start -= 1
    quote = text[start - 1:start] if start else ""
    if not quote or quote not in QUOTES or text[max(start - 2, 0):start - 1].isalnum():
        start, quote = begin, ""
    return start, ENDS[quote].search(text, end).start()


def tagged_values(text: str, tagged: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where each value in the tagged stretches of words stands; stretches are in order."""
    places = [m.span() for m in WORD.finditer(text.translate(BLANKS))]
    out: list[tuple[int, int]] = []
    for first, last in tagged:
        for k in range(first, last + 1):
            done = out[-1][1] if out else 0
            if places[k][1] <= done:
                continue
            start, end = value_span(text, *places[k])
            if k > first and out and not BREAK.search(text, done, places[k][0]):
                out[-1] = out[-1][0], end
            else:
                out.append((max(start, done), end))
    return out


def find_secrets(texts: pa.Array, langs: pa.Array, tagger: Tagger) -> list[list[tuple[int, int, int]]]:
    """(start, kind, end) of all secrets of each text, in code points and in order."""
    hints = pc.match_substring_regex(texts, HINT).to_pylist()
    first, features = word_features(texts, file_codes(texts, langs))
    tagged: dict[int, list[tuple[int, int]]] = {}
    for row, begin, end in tagger.secrets(first, features):
        tagged.setdefault(row, []).append((begin, end))
    out: list[list[tuple[int, int, int]]] = [[] for _ in hints]
    for row in sorted({*tagged, *(k for k, hint in enumerate(hints) if hint)}):
        text = texts[row].as_py()
        spans = [(start, kind, end) for start, kind, end, _ in pattern_spans(text)]
        if row in tagged:
            known = spans.copy()
            for begin, end in tagged_values(text, tagged[row]):
                if not any(a <= begin and end <= b for a, _, b in known):
                    spans.append((begin, 3, end))
        out[row] = sorted(spans)
    return out


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Secrets of each whole text; a null text has none.

    Returns doc_id, n_assign, n_access, n_hex and n_model (secrets by kind),
    pattern_spans and spans: ``kind:start:end`` by start, joined by commas, of
    the patterns and of all. Extra columns are ignored.
    """
    small_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(tagger)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = find_secrets(pc.fill_null(batch.column("text"), ""), batch.column("lang"), shared.value)
            counts = [pa.array([sum(kind == k for _, kind, _ in spans) for spans in found], pa.int64()) for k in range(4)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *counts,
                 pa.array([_listed([s for s in spans if s[1] < 3]) for spans in found], pa.string()),
                 pa.array([_listed(spans) for spans in found], pa.string())],
                names=["doc_id", "n_assign", "n_access", "n_hex", "n_model", "pattern_spans", "spans"])

    return _with_lang(documents).mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, n_model long, pattern_spans string, spans string")


def mask_secrets(documents: DataFrame, tagger: Tagger, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret in text replaced; other columns stay, and a null text stays null.

    Overlapping secrets are replaced by one mask. n_chars, where there is
    such a column, is brought in line with the new text.
    """
    small_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf("string")
    def masked(text: pd.Series, lang: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(text, pa.string()), pa.array(lang, pa.string())], ["text", "lang"])
        out: list[str | None] = []
        for part in slices(iter([batch])):
            texts = part.column("text")
            for body, spans in zip(texts.to_pylist(), find_secrets(
                    pc.fill_null(texts, ""), part.column("lang"), shared.value), strict=True):
                done = len(body or "")
                for start, _, end in sorted(spans, key=lambda s: (-s[2], -s[0])):
                    if start < done:
                        body = body[:start] + mask * (end <= done) + body[min(end, done):]
                        done = start
                out.append(body)
        return pd.Series(out, dtype=object)

    lang = F.col("lang").cast("string") if "lang" in documents.columns else F.lit("")
    changed = documents.withColumn("text", masked("text", lang))
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast("long")))
    return changed.select(documents.columns)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on and scan the whole documents table; pattern matches are also given as a digest."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return (scan_secrets(documents, train_tagger(documents))
            .withColumn("base_sha256", F.sha2("pattern_spans", 256)).drop("pattern_spans"))
