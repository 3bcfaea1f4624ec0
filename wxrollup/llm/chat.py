"""Chat formatting: turns of typed content parts to training text with a loss mask.

A turn's content is a list of parts (text, image, audio, document). They are
flattened in order: text is escaped, every other part becomes a placeholder
whose attachment keeps the reference and the number of tokens it expands to.

The template is ``<|im_start|>role\\ntext<|im_end|>\\n`` for each turn. Inside
texts a backslash is put between ``<`` and ``|`` wherever they meet (one more
where backslashes already stand there), so no text can hold a control string
and taking one backslash away again restores it exactly.

Everything here is column expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: A content part; only the fields of its own type are read.
PART_TYPE = ("struct<type:string,text:string,ref:string,width:int,height:int,"
             "seconds:double,pages:int>")

#: Types with a placeholder of their own, and the placeholder of all others.
PLACEHOLDERS, OTHER = ("image", "audio", "document"), "<|attachment|>"

#: Tokens that attachments expand to.
PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 256


def escape(text: Column) -> Column:
    """``text`` with ``<|`` broken up; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    plain = F.replace(F.coalesce(role, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return escape(F.replace(plain, F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    # Split at escaped backslashes, so that the n after one isn't a line break.
    pieces = F.split(unescape(role), r"\\\\", -1)
    return F.array_join(F.transform(pieces, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")



def _attachment_tokens(part: Column) -> Column:
    patches = lambda side: F.ceil(F.coalesce(part[side], F.lit(0)) / PATCH_PIXELS)
    return (F.when(part["type"] == "image", patches("width") * patches("height"))
            .when(part["type"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * AUDIO_TOKENS_PER_SECOND))
            .when(part["type"] == "document", F.coalesce(part["pages"], F.lit(0)) * TOKENS_PER_PAGE)
            .otherwise(0)).cast("long")


def _text_part(text: Column) -> Column:
    """A text as a list of one part."""
    absent = [F.lit(None)] * (PART_TYPE.count(",") - 1)
    return F.array(F.struct(F.lit("text"), text, *absent)).cast(f"array<{PART_TYPE}>")


def flatten_parts(parts: Column) -> Column:
    """``struct<text, attachments>`` of a list of ``PART_TYPE``.

    Parts stand on lines of their own, so that no two of them can form a
    control string together. Parts without a type, null parts and null lists
    give no text. Parts of other types become a common placeholder, so that no
    type can write a control string, and expand to zero tokens; their
    attachments keep the type.
    """
    present = F.filter(F.coalesce(parts, F.array().cast(f"array<{PART_TYPE}>")), lambda p: p["type"].isNotNull())
    written = F.transform(present, lambda p: F.when(p["type"] == "text", escape(p["text"]))
                          .when(p["type"].isin(*PLACEHOLDERS), F.concat(F.lit("<|"), p["type"], F.lit("|>"))).otherwise(OTHER))
    attached = F.transform(F.filter(present, lambda p: p["type"] != "text"), lambda p: F.struct(
        p["type"].alias("type"), p["ref"].alias("ref"), _attachment_tokens(p).alias("tokens")))
    return F.struct(F.array_join(written, "\n").alias("text"), attached.alias("attachments"))


def format_conversations(turns: DataFrame, loss_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per ``conv_id`` with its training text.

    ``turns`` has conv_id, turn, role and either text or parts (an array of
    ``PART_TYPE``). Returns conv_id, formatted, loss (for each turn that is
    learned: its number in the text from 0, and start and length, in code
    points, inside that turn) and attachments in the order of placeholders.

    Turns are ordered by turn, then role, then content, nulls first; repeated
    rows stay. A null role or text is empty. Rows with a null conv_id form
    one conversation. No rows give no conversations.
    """
    flat = flatten_parts(F.col("parts") if "parts" in turns.columns else _text_part(F.col("text")))
    role = _escape_role(F.col("role"))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    rows = turns.select("conv_id", F.struct(
        F.col("turn"), role.alias("role"), flat.alias("flat"), F.length(head).alias("start"),
        F.coalesce(F.col("role").isin(*loss_roles), F.lit(False)).alias("learned")).alias("t"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("ts"))
    numbered = F.transform(F.col("ts"), lambda t, i: F.struct(
        i.alias("turn"), t["start"].alias("start"), F.length(t["flat"]["text"]).alias("length"),
        t["learned"].alias("learned")))
    return grouped.select(
        "conv_id",
        F.array_join(F.transform("ts", lambda t: F.concat(
            F.lit(START), t["role"], F.lit("\n"), t["flat"]["text"], F.lit(END + "\n"))), "").alias("formatted"),
        F.transform(F.filter(numbered, lambda t: t["learned"]), lambda t: F.struct(
            t["turn"].alias("turn"), t["start"].alias("start"), t["length"].alias("length"))).alias("loss"),
        F.flatten(F.transform("ts", lambda t: t["flat"]["attachments"])).alias("attachments"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The turns and the learned texts read back from formatted text.

    Takes what ``format_conversations`` returns; adds turns (role and text,
    unescaped) and loss_texts (the unescaped text under each span of the
    loss mask). Placeholders stay in the texts as they are.
    """
    segments = F.split(F.col("formatted"), r"<\|im_end\|>\n", -1)
    cut = formatted.withColumn("segments", F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0))))
    body = lambda s: F.substr(s, F.lit(len(START) + 1))
    return cut.withColumns({
        "turns": F.transform("segments", lambda s: F.struct(
            _unescape_role(F.substring_index(body(s), "\n", 1)).alias("role"),
            unescape(F.substr(body(s), F.instr(body(s), "\n") + 1)).alias("text"))),
        "loss_texts": F.transform("loss", lambda m: unescape(F.substr(
            F.get(F.col("segments"), m["turn"]), m["start"] + 1, m["length"]))),
    }).drop("segments")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats every conversation, reads it back and returns what it holds.

    conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for
    each turn), loss_chars and loss_sha256 (of all learned text together)
    and formatted_chars: enough to compare a formatted corpus with its source.
    """
    back = read_conversations(format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("loss_texts", "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
