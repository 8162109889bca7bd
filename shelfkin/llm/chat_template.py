r"""Format conversations with a chat template and parse them back into turns.

    <turn>user
    What is a shelf?</turn>
    <turn>assistant
    What one store offers in one week.</turn>

In roles and texts, backslashes, opening tags and closing tags are escaped as ``\b``, ``\o`` and ``\c``. Newlines
in roles are escaped as ``\n``. This prevents a text from closing its turn or impersonating another role.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from shelfkin.llm.corpus import text_or_empty

_OPEN, _CLOSE = "<turn>", "</turn>"
# The backslash is escaped first and unescaped last.
_TEXT_ESCAPES = {"\\": r"\b", _OPEN: r"\o", _CLOSE: r"\c"}
_ROLE_ESCAPES = _TEXT_ESCAPES | {"\n": r"\n"}


def format_conversations(
    turns: DataFrame, key_columns: Sequence[str], trained_role: str = "assistant"
) -> DataFrame:
    """Return one row per key, with its turns rendered as ``formatted`` in order of their unique ``position``.

    ``loss_spans`` is the loss mask: the ``start`` and exclusive ``end``, in code points, of each text from
    ``trained_role``. Null roles and texts are treated as empty. Each conversation must fit in a single row.
    """
    header = concat(
        lit(_OPEN), _escape(coalesce("role", lit("")), _ROLE_ESCAPES), lit("\n")
    )
    footer = f"{_CLOSE}\n"
    # Alias the key columns to avoid name collisions with intermediate columns.
    aliases = [f"key_{i}" for i in range(len(key_columns))]
    rendered = turns.select(
        *(
            col(name).alias(alias)
            for name, alias in zip(key_columns, aliases, strict=True)
        ),
        "position",
        (col("role") == trained_role).alias("is_trained"),
        length(header).alias("head_length"),
        concat(header, _escape(text_or_empty(), _TEXT_ESCAPES), lit(footer)).alias(
            "turn"
        ),
    )
    window = (
        Window.partitionBy(*aliases)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = rendered.withColumn("length", length("turn")).withColumn(
        "end", F.sum("length").over(window)
    )
    start = col("end") - col("length") + col("head_length")
    end = col("end") - len(footer)
    span = when(col("is_trained"), struct(start.alias("start"), end.alias("end")))
    conversations = with_offsets.groupBy(*aliases).agg(
        array_join(
            sort_array(collect_list(struct("position", "turn")))["turn"], ""
        ).alias("formatted"),
        sort_array(collect_list(span)).alias("loss_spans"),
    )
    return conversations.toDF(*key_columns, "formatted", "loss_spans")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(_OPEN) + 1)), "\n", 2)
        return struct(
            _unescape(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(formatted, f"{_CLOSE}\n"), ""), parse_turn)


def extract_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the original texts covered by the loss mask, without a separator."""

    def extract_span(span: Column) -> Column:
        return _unescape(
            substr(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform(loss_spans, extract_span), "")


def conversation_digests(
    conversations: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Parse formatted conversations and return audit counts and checksums of their turns and trained text."""
    formatted = col("formatted")
    parsed = conversations.select(
        *key_columns,
        parse_turns(formatted).alias("turns"),
        extract_trained_text(formatted, col("loss_spans")).alias("trained"),
        length(formatted).cast("bigint").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        *key_columns,
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _escape(text: Column, escapes: Mapping[str, str]) -> Column:
    for raw, escaped in escapes.items():
        text = replace(text, lit(raw), lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    for raw, escaped in reversed(_ROLE_ESCAPES.items()):
        text = replace(text, lit(escaped), lit(raw))
    return text
