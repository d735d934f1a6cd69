"""Bring chat records of different layouts into one format, on built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Field paths of a record, as Spark describes them without types, and the expression that
# reads its turns from the parsed record ``r``. Another layout needs another entry, no code.
LAYOUTS = {
    "OBJECT<role, text>":
        "array(cast(r as struct<role: string, text: string>))",
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>":
        "transform(variant_get(r, '$.messages', 'array<struct<role: string, content: string>>'),"
        " m -> struct(m.role as role, m.content as text))",
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>":
        "transform(variant_get(r, '$.conversations', 'array<struct<from: string, value: string>>'),"
        " m -> struct(case m.from when 'human' then 'user' when 'gpt' then 'assistant'"
        " else m.from end as role, m.value as text))",
    "OBJECT<completion, prompt>":
        "array(struct('user' as role, variant_get(r, '$.prompt', 'string') as text),"
        " struct('assistant' as role, variant_get(r, '$.completion', 'string') as text))",
    "OBJECT<instruction, output>":
        "array(struct('user' as role, variant_get(r, '$.instruction', 'string') as text),"
        " struct('assistant' as role, variant_get(r, '$.output', 'string') as text))",
    "OBJECT<input, instruction, output>":
        "array(struct('user' as role, concat_ws('\\n\\n', variant_get(r, '$.instruction', 'string'),"
        " nullif(variant_get(r, '$.input', 'string'), '')) as text),"
        " struct('assistant' as role, variant_get(r, '$.output', 'string') as text))",
}
TYPES = (r": (VOID|STRING|BOOLEAN|BIGINT|DOUBLE|FLOAT|DATE|BINARY|UUID|VARIANT|TIMESTAMP(_NTZ)?"
         r"|DECIMAL\(\d+,\d+\))")
OPEN, CLOSE = "<turn ", "</turn>\n"


def canonical_turns(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Add ``layout`` and ``turns`` (array of role and text) to JSON records.

    The hash of a record's nested field paths selects its mapping. Records that are null,
    no JSON or of an unknown layout get null in both; columns of these names are replaced.
    Null roles and texts become empty strings.
    """
    parsed = records.withColumn("turns", F.struct(F.try_parse_json(record_col).alias("r")))
    paths = F.regexp_replace(F.schema_of_variant("turns.r"), TYPES, "")
    parsed = parsed.withColumn("layout", F.xxhash64(paths))
    turns = F.lit(None).cast("array<struct<role: string, text: string>>")
    name = F.lit(None).cast("string")
    for layout, expression in LAYOUTS.items():
        known = F.col("layout") == F.xxhash64(F.lit(layout))
        read = F.expr(expression.replace("(r,", "(turns.r,").replace("(r as", "(turns.r as"))
        turns, name = F.when(known, read).otherwise(turns), F.when(known, layout).otherwise(name)
    filled = F.transform(turns, lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    return parsed.withColumns({"turns": filled, "layout": name})


def escape(text: Column) -> Column:
    """Write out the characters that mark turns, so that no text can hold a mark."""
    for plain, written in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in ((">", "&gt;"), ("<", "&lt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def format_chats(turns: DataFrame, chat_col: str, order: list[str]) -> DataFrame:
    """``(chat, formatted, loss_spans)`` from one row per turn (``role``, ``text``).

    ``loss_spans`` has start and length, in characters, of each assistant text: what a
    model is trained to write. Turns are put in the given order, ties by role and text;
    turns without a chat id form one chat. A chat is one string in the end, so its rows
    meet in one task; its size is what limits that task.
    """
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(">"))
    cut = turns.select(F.col(chat_col), *order, "role", "text", head.alias("head"),
                       escape(F.col("text")).alias("body"))
    cut = cut.withColumn("piece", F.concat("head", "body", F.lit(CLOSE)))
    by = Window.partitionBy(chat_col).orderBy(*order, "role", "text")
    before = F.coalesce(F.sum(F.length("piece")).over(
        by.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    span = F.when(F.col("role") == "assistant", F.struct(
        (before + F.length("head")).cast("int").alias("start"), F.length("body").alias("length")))
    rows = cut.select(chat_col, F.row_number().over(by).alias("place"), span.alias("span"), "piece")
    pieces = F.array_sort(F.collect_list(F.struct("place", "piece", "span")))
    return (rows.groupBy(chat_col).agg(pieces.alias("pieces")).select(
        chat_col, F.array_join("pieces.piece", "").alias("formatted"),
        F.filter("pieces.span", lambda s: s.isNotNull()).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, as they were before formatting."""
    pieces = F.split(formatted, CLOSE)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(len(OPEN) + 1)), ">", 1)).alias("role"),
        unescape(F.substring_index(p, ">", -1)).alias("text")))


def read_loss(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substr(formatted, s["start"] + 1, s["length"]))), "")
