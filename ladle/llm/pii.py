"""Personal data in texts: fixed formats, and identifiers found by their context.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their format, credentials by their format or the name they are assigned to.
All serve as seeds: the words around a seed together with its rough shape are
patterns, and a pattern whose matches are mostly known identifiers vouches for
the other tokens it matches. Patterns and tokens form a graph that Spark
scores in rounds; tokens matched by patterns of high confidence are reported as
further identifiers, of the kind ``context``, and so are credentials.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.session import materialize

KINDS = ("email", "ip", "card", "phone")
CONTEXT = "context"

ROUNDS = 3
# A pattern counts once it has met this many different seeds, and when its tokens score this much on average.
MIN_SEEDS = 3
MIN_CONFIDENCE = 0.8

_WORTH_A_LOOK = re.compile(r"[0-9@]")
_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only begin where no digit stands before it, which keeps long runs of digits linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
_TOKEN = re.compile(r"[0-9][^\s\"'=<>]*")
_TOKEN_ENDS = frozenset(" \t\n\r\f\v\"'=<>")
_TRIM = "\"'.,;:!?()[]{}<>#*$%&|"
_WORD = re.compile(r"[^\W_]+(?:[_-][^\W_]+)*")
# Text on either side that is searched for context words.
_REACH = 60
_ASSIGNED = re.compile(r"[:=]\s{0,4}[\"']?([^\s\"',;<>=:]{8,}=*)")
_SECRET_NAME = re.compile(r"(?:token|secret|passw(?:or)?d|passphrase|credentials?|(?:api|access|private|auth)[_ -]?key)[\"']?\s*$", re.I)
_KEY = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|[sr]k_live_[A-Za-z0-9]{16,}"
                  r"|eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]+")


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def find_by_format(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every e-mail, IP, card and phone, kind by kind in text order.

    Positions count code points; ``end`` is exclusive. Matches of one kind
    never overlap; those of different kinds may.
    """
    found = []
    last = 0
    for m in _AT.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            last = m.end()
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The word before a token alone, with the one before it, and with the one after, each with the token's rough shape.

    Quotes and other signs between the words do not count. Empty if no word stands before the token.
    """
    before = _WORD.findall(text[max(0, start - _REACH):start].lower())[-2:]
    if not before:
        return []
    shape = "".join(sorted({"9" if c.isdigit() else "a" if c.isalpha() else "-" for c in text[start:end]}))
    after = _WORD.search(text, end, end + _REACH)
    found = [f"{before[-1]} {shape}"]
    if len(before) > 1:
        found.append(f"{before[-1]} {shape} after {before[0]}")
    if after:
        found.append(f"{before[-1]} {shape} before {after[0].lower()}")
    return found


def _fails_check(token: str) -> bool:
    """Whether a token has the form of a card number or IP address but is none."""
    digits = _NOT_DIGIT.sub("", token)
    return bool(_IP.fullmatch(token)) or 16 <= len(digits) <= 19 and not token.strip("0123456789 -")


def _digest(value: str) -> str:
    """Stands for a value of any length where values are compared."""
    return hashlib.blake2b(value.encode(), digest_size=16).hexdigest()


def _mentions(text: str, found: list[tuple[str, int, int]]) -> list[dict]:
    """Every token that could be an identifier, seeds included, with its patterns.

    ``report`` is true for credentials, false for what is never reported
    through its context, and null for tokens that patterns decide on.
    """
    mentions = [(a, b, True, False) for _, a, b in found]
    covered = sorted((a, b) for _, a, b in found)
    secrets = []
    at = 0
    for m in _ASSIGNED.finditer(text):
        a, b = m.start(1), m.start(1) + len(m[1].rstrip(_TRIM))
        while at < len(covered) and covered[at][1] <= a:
            at += 1
        if (b - a >= 8 and any(c.isdigit() for c in text[a:b]) and _SECRET_NAME.search(text[max(0, m.start() - 30):m.start()])
                and not any(x < b and y > a for x, y in covered[at:at + 4])):
            secrets.append((a, b))
    mentions += [(a, b, True, True) for a, b in secrets]
    covered = sorted(covered + secrets)
    at = last = 0
    for m in _TOKEN.finditer(text):
        a = m.start()
        while a > last and text[a - 1] not in _TOKEN_ENDS:
            a -= 1
        last = m.end()
        token = text[a:last].strip(_TRIM)
        # Identifiers are long and mostly not plain numbers or versions.
        if len(token) < 8 or sum(c.isdigit() for c in token) < 3:
            continue
        a = text.index(token, a)
        b = a + len(token)
        while at < len(covered) and covered[at][1] <= a:
            at += 1
        if not any(x < b and y > a for x, y in covered[at:at + 4]):
            key = bool(_KEY.fullmatch(token))
            mentions.append((a, b, key, True if key else False if _fails_check(token) else None))
    out = []
    for a, b, seed, report in mentions:
        patterns = _patterns(text, a, b)
        if patterns or report:
            out.append({"start": a, "end": b, "seed": seed, "report": report, "patterns": patterns, "value": _digest(text[a:b])})
    return out


_SPANS = "array<struct<kind:string,start:int,end:int>>"
_MENTIONS = "array<struct<start:int,end:int,seed:boolean,report:boolean,patterns:array<string>,value:string>>"


def _scan(docs: DataFrame) -> DataFrame:
    """_key, doc_id, base spans and mentions of every row."""
    from pyspark.sql.types import _parse_datatype_string
    from pyspark.sql.pandas.types import to_arrow_schema
    schema = _parse_datatype_string(f"_key long, doc_id long, base {_SPANS}, mentions {_MENTIONS}")
    arrow = to_arrow_schema(schema)

    def scan(batches):
        for batch in batches:
            base, mentions = [], []
            for text in batch.column("text").to_pylist():
                found = find_by_format(text) if text and _WORTH_A_LOOK.search(text) else []
                base.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
                mentions.append(_mentions(text, found) if text and _WORTH_A_LOOK.search(text) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key"), batch.column("doc_id"),
                 pa.array(base, arrow.field("base").type), pa.array(mentions, arrow.field("mentions").type)],
                schema=arrow)

    return docs.mapInArrow(scan, schema)


def trusted_patterns(mentions: DataFrame, rounds: int = ROUNDS, min_seeds: int = MIN_SEEDS,
                     min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Patterns that mostly match identifiers, with their confidence.

    ``mentions`` has pattern, value and seed. Seeds score 1 and stay there. In
    each round every other value takes the mean of its patterns, and a pattern
    scores the mean of its different values. Nothing vouches for itself: what
    a pattern hears of a value comes from patterns with another word alone,
    and what those say of the value rests on their other values.
    """
    word = F.substring_index("pattern", " ", 1)
    heard = materialize(mentions.groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
                        .select("pattern", "value", "seed", word.alias("word"), F.col("seed").cast("double").alias("score")))
    for _ in range(rounds):
        sums = heard.groupBy("pattern").agg(F.sum("score").alias("_sum"), F.count("*").alias("_n"))
        said = heard.join(sums, "pattern").withColumn(
            "said", F.when(F.col("_n") > 1, (F.col("_sum") - F.col("score")) / (F.col("_n") - 1)).otherwise(0.0))
        by_word = said.groupBy("value", "word").agg(F.avg("said").alias("_own"))
        by_value = by_word.groupBy("value").agg(F.sum("_own").alias("_all"), F.count("*").alias("_words"))
        others = by_word.join(by_value, "value").select(
            "value", "word", F.when(F.col("_words") > 1, (F.col("_all") - F.col("_own")) / (F.col("_words") - 1))
            .otherwise(0.0).alias("_others"))
        heard = materialize(heard.drop("score").join(others, ["value", "word"]).select(
            "pattern", "value", "seed", "word", F.when(F.col("seed"), 1.0).otherwise(F.col("_others")).alias("score")))
    return (heard.groupBy("pattern").agg(F.avg("score").alias("confidence"), F.sum(F.col("seed").cast("int")).alias("seeds"))
            .where((F.col("seeds") >= min_seeds) & (F.col("confidence") >= min_confidence)))


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Identifiers in every row's whole text: doc_id, base and spans.

    ``base`` holds the spans found by format and ``spans`` all of them, both
    arrays of (kind, start, end) ordered by kind as listed in ``KINDS``, then
    ``context``, then by start. A null text counts as empty and gives empty
    arrays. Repeated rows each keep their own result.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("_key"), F.col("doc_id").cast("long"), "text")
    scanned = materialize(_scan(rows))
    mentions = (scanned.where(F.size("mentions") > 0)
                .select("_key", F.inline("mentions")))
    placed = mentions.withColumn("pattern", F.explode("patterns"))
    patterns = trusted_patterns(placed.select("pattern", "value", "seed"))
    by_context = placed.where("report is null").join(patterns.select("pattern"), "pattern", "left_semi")
    more = (by_context.select("_key", "start", "end").unionByName(mentions.where("report").select("_key", "start", "end"))
            .groupBy("_key").agg(F.sort_array(F.collect_set(F.struct(
                F.lit(CONTEXT).alias("kind"), "start", "end"))).alias("more")))
    return scanned.join(more, "_key", "left").select(
        "doc_id", "base", F.when(F.col("more").isNull(), F.col("base"))
        .otherwise(F.concat("base", "more")).alias("spans"))


def mask_identifiers(docs: DataFrame) -> DataFrame:
    """Replace every identifier in ``docs.text`` by its kind in brackets, e.g. ``[email]``.

    Overlapping spans become one mark, named after the first. Rows without
    identifiers, null texts included, stay as they are; n_chars, if there,
    follows the new text.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    suspicious = F.coalesce(F.col("text").rlike("[0-9@]"), F.lit(False))
    spans = (find_identifiers(keyed.where(suspicious).select(F.col("_key").alias("doc_id"), "text"))
             .where(F.size("spans") > 0).dropDuplicates(["doc_id"])
             .select(F.col("doc_id").alias("_key"), F.col("spans").alias("_spans")))
    found = keyed.where(suspicious).join(spans, "_key", "left")
    # Pieces between the spans, left to right; `end` is how far the text has been copied.
    ordered = F.array_sort("_spans", lambda a, b: F.when(a["start"] < b["start"], -1)
                           .when(a["start"] > b["start"], 1).otherwise(b["end"] - a["end"]))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("end"))
    merged = F.aggregate(
        ordered, start,
        lambda done, s: F.when(s["start"] < done["end"], F.struct(
            done["out"].alias("out"), F.greatest(done["end"], s["end"]).alias("end")))
        .otherwise(F.struct(F.concat(done["out"], F.substring(F.col("text"), done["end"] + 1, s["start"] - done["end"]),
                                     F.lit("["), s["kind"], F.lit("]")).alias("out"), s["end"].alias("end"))),
        lambda done: F.concat(done["out"], F.substring(F.col("text"), done["end"] + 1, F.length("text"))))
    found = found.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(merged))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars"))
                                 .otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return keyed.where(~suspicious).drop("_key").unionByName(found.select(*docs.columns))
