"""PII detection: regexes find candidate spans, checksums validate them, and context words adjust the score.

The regexes use possessive quantifiers and match only from the start of a run. They find the same spans as their
plain forms, but in linear time and without overflowing the stack on a long run of letters or digits.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    get,
    inline,
    isnotnull,
    least,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from shelfkin.llm import checksums
from shelfkin.llm.corpus import select_document_texts, read_corpus
from shelfkin.sources.tables import TableLocations

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
_SUPPORT, _DOUBT = 0.35, 0.2


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    Attributes:
        kind: Name of the PII entity type.
        pattern: Regex for candidate spans, matched leftmost first without overlap. Must not match the empty string.
        clue: Cheap prefilter regex that matches every text ``pattern`` matches.
        score: Base score of a validated span, before context adjustments.
        confirm: Validates a candidate value. Invalid candidates are dropped, and their substrings are not retried.
        supporting: Context words that raise the score when they appear near the span.
        doubting: Context words that lower the score.
    """

    kind: str
    pattern: str
    clue: str
    score: float
    confirm: Callable[[Column], Column] = isnotnull
    supporting: tuple[str, ...] = ()
    doubting: tuple[str, ...] = ()


_DIGIT = "[0-9]"
_PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "cell",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_SERIAL_CONTEXT_WORDS = ("order", "invoice", "serial", "tracking", "isbn", "sku")

# High-confidence formats: context can't lower their score below the default threshold.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        score=0.9,
        supporting=("email", "mail", "contact", "courriel", "correo"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        clue=_DIGIT,
        score=0.75,
        confirm=checksums.is_ip_address,
        supporting=("ip", "address", "host", "server", "login"),
        doubting=("version", "release", "build", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        clue=_DIGIT,
        score=0.75,
        confirm=checksums.is_card_number,
        supporting=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "amex",
            "kreditkarte",
            "carte",
            "tarjeta",
        ),
        doubting=_SERIAL_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        clue=_DIGIT,
        score=0.75,
        confirm=checksums.is_phone_number,
        supporting=_PHONE_CONTEXT_WORDS,
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        clue=_DIGIT,
        score=0.85,
        confirm=checksums.is_iban,
        supporting=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        clue=_DIGIT,
        score=0.55,
        confirm=checksums.is_social_security_number,
        supporting=("ssn", "social security", "taxpayer"),
        doubting=_SERIAL_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+.-].)(?<![0-9] .)(?:[0-9]{3}\) ?|[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        clue=_DIGIT,
        score=0.3,
        supporting=_PHONE_CONTEXT_WORDS,
        doubting=_SERIAL_CONTEXT_WORDS,
    ),
)


def detect_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return one row per PII span: ``doc_id``, ``kind``, ``start`` and exclusive ``end`` in code points, and ``score``.

    The context window extends ``CONTEXT_CHARS`` to each side, but not past another candidate of the same kind.
    Spans of different kinds may overlap. A null or empty text has no spans. Rows with a null ``doc_id`` are
    dropped, and rows are deduplicated by ``doc_id``, keeping the text that sorts last. Other columns are
    ignored. Empty input returns no rows.
    """
    window = (
        Window.partitionBy("doc_id", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans = _find_candidate_spans(
        select_document_texts(documents), recognizers
    ).withColumn("end", F.sum("advance").over(window))
    score = coalesce(
        *(when(col("kind") == rec.kind, _score_candidate(rec)) for rec in recognizers)
    )
    start = col("end") - length("value")
    scored = spans.select(
        "doc_id", "kind", start.alias("start"), "end", score.alias("score")
    )
    return scored.where(col("score") >= min_score)


def redact(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, with each span replaced by a placeholder for its kind, such as ``[email]``."""
    window = Window.partitionBy("doc_id").orderBy("start", desc("end"), "kind")
    prev_end = coalesce(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    sorted_spans = sort_array(collect_list(struct("covered", "start", "kind")))
    redactions = (
        spans.select("doc_id", "kind", "start", "end", prev_end.alias("covered"))
        .where(col("end") > col("covered"))
        .groupBy("doc_id")
        .agg(sorted_spans.alias("cuts"), F.max("end").alias("end"))
    )

    def redact_segment(span: Column) -> Column:
        prefix = substr("text", span["covered"] + 1, span["start"] - span["covered"])
        return concat(prefix, lit("["), span["kind"], lit("]"))

    redacted = concat(
        array_join(transform("cuts", redact_segment), ""),
        substr("text", col("end") + 1),
    )
    joined = select_document_texts(documents).join(redactions, "doc_id", "left")
    return joined.select("doc_id", coalesce(redacted, "text").alias("text"))


def personal_data_report(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Return each document's span count per base kind, a checksum of those spans, and a list of all its spans."""
    documents = read_corpus(spark, tables, "documents")
    base_kinds = [rec.kind for rec in BASE_RECOGNIZERS]
    kind_order = array_position(lit([rec.kind for rec in RECOGNIZERS]), col("kind"))
    span = struct(
        kind_order, "start", concat_ws(":", "kind", "start", "end").alias("label")
    )

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(collect_list(spans))["label"], ",")

    doc_spans = (
        documents.select("doc_id")
        .dropna()
        .unionByName(detect_pii(documents), allowMissingColumns=True)
    )
    return doc_spans.groupBy("doc_id").agg(
        *(count_if(col("kind") == kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(when(col("kind").isin(base_kinds), span)), 256).alias(
            "base_sha256"
        ),
        format_spans(when(col("kind").isNotNull(), span)).alias("spans"),
    )


def _find_candidate_spans(
    texts: DataFrame, recognizers: Sequence[Recognizer]
) -> DataFrame:
    """Return each match's ``value``, ``context`` and ``advance`` (its end offset minus the previous match's).

    Spark has no function that returns all match offsets, so they are derived from the gaps between matches.
    """
    text = col("text")
    prefilters = {rec.clue: f"clue_{n}" for n, rec in enumerate(recognizers)}
    scanned = texts.withColumns(
        {name: text.rlike(pattern) for pattern, name in prefilters.items()}
    )
    values = [
        when(col(prefilters[rec.clue]), regexp_extract_all(text, lit(rec.pattern), 0))
        for rec in recognizers
    ]
    scanned = scanned.select(
        "doc_id",
        "text",
        *(matches.alias(f"values_{n}") for n, matches in enumerate(values)),
    )

    def build_match_struct(rec: Recognizer, matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, rec.pattern))
        return struct(
            lit(rec.kind).alias("kind"), matches.alias("found"), gaps.alias("gaps")
        )

    matches_by_kind = array(
        *(
            build_match_struct(rec, col(f"values_{n}"))
            for n, rec in enumerate(recognizers)
        )
    )
    before = get("gaps", col("number"))
    after = get("gaps", col("number") + 1)
    context = concat_ws(
        " ", right(before, lit(CONTEXT_CHARS)), left(after, lit(CONTEXT_CHARS))
    )
    advance = length(before) + length("value")
    return (
        scanned.select("doc_id", inline(matches_by_kind))
        .select("doc_id", "kind", "gaps", posexplode("found").alias("number", "value"))
        .select(
            "doc_id",
            "kind",
            "number",
            "value",
            context.alias("context"),
            advance.alias("advance"),
        )
    )


def _score_candidate(recognizer: Recognizer) -> Column:
    """Return a candidate's context-adjusted score, or null if it fails validation."""
    score = lit(recognizer.score)
    for words, adjustment in (
        (recognizer.supporting, _SUPPORT),
        (recognizer.doubting, -_DOUBT),
    ):
        if words:
            words_pattern = "|".join(rf"\Q{word}\E" for word in words)
            score += when(
                col("context").rlike(rf"(?iU)\b(?:{words_pattern})\b"), adjustment
            ).otherwise(0)
    return when(recognizer.confirm(col("value")), F.round(least(score, lit(1.0)), 2))
